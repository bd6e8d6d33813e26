SELECT store_id, store_name, prefecture, store_format FROM store_master
