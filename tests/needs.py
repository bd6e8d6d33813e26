"""Synthetic search queries that express intent without naming a product, with hand-labelled relevance criteria.

A product is relevant if one of its categories is in ``shelves``, or its description contains one of ``phrases``.
`TUNING_QUERIES` was used to tune the search parameters; `HELD_OUT_QUERIES` was not.
"""

from typing import NamedTuple


class RelevanceQuery(NamedTuple):
    text: str
    shelves: str = ""
    phrases: str = ""

    def is_met_by(self, product: dict) -> bool:
        categories = {
            (product[f"category_{level}"] or "").strip()
            for level in ("large", "medium", "small")
        }
        description = product["product_description"] or ""
        return bool(categories & set(self.shelves.split())) or any(
            phrase in description for phrase in self.phrases.split()
        )


TUNING_QUERIES = [
    RelevanceQuery("今夜はお肉が食べたい", "精肉 肉豆腐"),
    RelevanceQuery("海の幸を買いたい", "水産 削り節"),
    RelevanceQuery("新鮮な野菜がほしい", "根菜 葉もの きのこ類"),
    RelevanceQuery("旬の果物", "カット果実 柑橘"),
    RelevanceQuery("何か飲み物を探しています", "飲みもの"),
    RelevanceQuery("部屋を掃除したい", "掃除用品"),
    RelevanceQuery("服を洗うのに使うもの", "洗濯用品"),
    RelevanceQuery("朝ごはんに食べるもの", phrases="朝の食卓"),
    RelevanceQuery("お弁当のおかずを探している", phrases="昼の弁当"),
    RelevanceQuery("災害に備えて置いておくもの", phrases="防災の備え 日持ち"),
    RelevanceQuery(
        "筋肉をつけたいのでたんぱく質をとりたい", phrases="高たんぱく 体づくり"
    ),
    RelevanceQuery("減塩している父に", phrases="塩分ひかえめ"),
    RelevanceQuery("お金を節約できる安いもの", phrases="節約 手ごろな値段"),
    RelevanceQuery("一人暮らしにちょうどいい", phrases="ひとり暮らし 使い切り"),
    RelevanceQuery("油で揚げたおかず", "揚げもの 厚揚げ"),
    RelevanceQuery("和菓子が食べたい", "かりんとう 団子 ようかん"),
    RelevanceQuery("冷たい氷のお菓子", "氷菓"),
    RelevanceQuery("お寿司を食べたい気分", "巻きずし"),
    RelevanceQuery(
        "豆を使った食品", "乾燥豆 納豆 とうふ 豆乳 豆ベーグル 肉豆腐 きな粉"
    ),
    RelevanceQuery("運動した後に食べたい", phrases="運動のあと 体づくり"),
    RelevanceQuery("辛いものが好き", phrases="ほどよい辛み"),
    RelevanceQuery("焼きたてのパン", "ベーカリー"),
    RelevanceQuery("ダイエット中なので糖を控えたい", phrases="糖質ひかえめ"),
    RelevanceQuery("友達の家に持っていくおみやげ", phrases="手みやげ"),
]

HELD_OUT_QUERIES = [
    RelevanceQuery("魚料理の材料", "水産 削り節"),
    RelevanceQuery("貝が食べたい", "貝類"),
    RelevanceQuery("鶏肉を使いたい", "とり肉 鶏ひき"),
    RelevanceQuery("豚肉はありますか", "ぶた肉 豚ひき"),
    RelevanceQuery("牛肉で夕飯を作る", "うし肉 合いびき"),
    RelevanceQuery("緑の葉っぱの野菜", "葉もの"),
    RelevanceQuery("秋のキノコ", "きのこ類"),
    RelevanceQuery("お酒を飲みたい", "果実酒"),
    RelevanceQuery("お茶のようなハーブの飲み物", "ハーブティー"),
    RelevanceQuery("台所で使う道具", "台所用品 保存用品"),
    RelevanceQuery("食べ残しを保存しておきたい", "保存用品"),
    RelevanceQuery("使い捨ての紙の食器", "紙製品"),
    RelevanceQuery("ごはんのお供になる漬け物", "漬物"),
    RelevanceQuery("よく煮込んだおかず", "煮もの"),
    RelevanceQuery("三時のおやつに何かほしい", "おやつ"),
    RelevanceQuery("長く置ける乾いた食材", "乾物 干物", "日持ち"),
    RelevanceQuery("健康に気をつけている人向け", phrases="健康を気づかう"),
    RelevanceQuery("子どもが喜ぶもの", phrases="お子さま"),
    RelevanceQuery("シニアの方におすすめ", phrases="シニア世代"),
    RelevanceQuery("忙しくて料理する時間がない", phrases="時短調理 忙しい学生 共働き"),
    RelevanceQuery("夜中にお腹がすいたとき", phrases="夜食"),
    RelevanceQuery(
        "家族が多いので量がたくさんほしい",
        phrases="大家族 たっぷり容量 増量 まとめ買い",
    ),
    RelevanceQuery("無添加のものがいい", phrases="添加物なし 天然素材"),
    RelevanceQuery("年末年始に親戚が集まる", phrases="年末の集まり"),
    RelevanceQuery("食物せんいをとりたい", phrases="せんい質"),
    RelevanceQuery("産地から直接届くもの", phrases="産地直送 毎朝届く"),
    RelevanceQuery("晩に一杯やるときのつまみ", phrases="晩酌"),
    RelevanceQuery("学生の下宿生活に", phrases="忙しい学生 ひとり暮らし"),
    RelevanceQuery("のどが渇いた", "飲みもの"),
    RelevanceQuery(
        "甘いものがほしい",
        "かりんとう 団子 氷菓 ようかん 甘栗 甘酒 デニッシュ 蒸しもの 焼きもの",
        "やさしい甘み",
    ),
]
