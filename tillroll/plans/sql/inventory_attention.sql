SELECT * FROM $latest_inventory WHERE needs_attention
