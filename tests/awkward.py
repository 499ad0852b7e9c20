"""Small, deterministic test tables covering the edge cases the schemas allow.

All data is synthetic, and the malformed JSON and truncated lines are intentional. Low-cardinality words,
ids and timestamps make ties and collisions common, and one hot key accounts for about a third of each log.
"""

import json
import math
import random
from datetime import datetime, timedelta

START_TIME = datetime(2025, 1, 1)

INDICES = ["main", "main", "main", "articles-v1", "articles-v3", "old.2019", "unlisted"]
TYPES = ["note", "note", "Reply", "émail"]
IDS = ["hot"] * 20 + ["", " hot", "HOT", "auto-3-1"] + [f"d{i}" for i in range(40)]

COMMON_WORDS = ["the", "of", "with"]
LONG_WORD = "donaudampfschifffahrtsgesellschaftskapitän"
RARE_WORDS = [
    stem + suffix
    for stem in ("spark", "lake", "rest", "licens", "tabl")
    for suffix in ("", "e", "s", "ed")
]
RARE_WORDS += [
    "é",
    "ét",
    "a",
    "ab",
    "ba",
    "中文",
    "中",
    "привет",
    "x1",
    "42",
    "𠀀b",
    LONG_WORD,
    LONG_WORD[:24],
]
MISSPELT_WORDS = [
    "sprak",
    "lakee",
    "rst",
    "zzzzzz",
    "b",
    "文",
    "𠀀",
    "x" + LONG_WORD[:-1],
    LONG_WORD[:26],
    LONG_WORD[2:],
]

ATTRS = [
    None,
    "",
    "null",
    "[1, 2]",
    "{}",
    '{"price": 1} trailing',
    '{"price": 1},0] x',
    "{'price': 1}",
    '{"price": NaN}',
    '{"price": 7, "client": {"bui',
    ' {"price" : 1.0, "stock": 5.0, "active": "true", "published": "2024-02-29", "lang": "f\\u0072"}\n',
    '{"price": "12.5", "stock": "-7", "active": 1, "published": "2023-02-29", "lang": 3, "client": {"build": "9"}}',
    '{"price": "12,5", "stock": 1234567890123456789, "active": "TRUE", "published": "2024-1-1", "client": 4}',
    '{"price": 1e2, "price": 80, "stock": 1e2, "active": false, "client": {"build": 1, "build": 120}, "Lang": "x"}',
    '{"price": "5\\n", "stock": 12345678901234567890123, "published": "0000-01-01", "client.build": 7, "lang": ""}',
    '{"price": null, "stock": [1], "client": {"build": {"a": {"b": {"c": true}}}, "empty": {}}, "list": [{"x": 1.50}]}',
    '{"price": {"net": 2}, "client": {"build": null, "app": "say \\"hi\\" {"}}',
    '{"client": {"build": {"a": 1}}}',
    '{"client": {}}',
    '{"client": null}',
]

PROPS = [
    '{"a": [1, [2.5, null, {"b": [true]}], {"b": "x"}, []], "": {"": 0.001}, "row_id": 100.0, "_source": -0}',
    '{"big": 9223372036854775807, "huge": 9223372036854775808, "a[]": "key", "q\\"\'`?": [[], {}, "\\n"]}',
    '{"deep": ' + '[{"z": ' * 12 + "1.0" + "}]" * 12 + "}",
]

SCRIPTS = [
    "view_count += 3",
    "view_count-=10",
    "view_count = 007",
    "view_count += 1\n",
    "view_count += many",
    "",
]
SCRIPTS += [
    'tags.add("a")',
    'tags.remove("a"); tags.add("z;")',
    'tags.clear();tags.add("b");',
]
SCRIPTS += [
    "ttl_ms -= -5; author = null",
    'title = "a \\"b\\" (c)"; title += "\\u00e9"',
    'text += " more"',
]
SCRIPTS += ["view_count = null", "delete", "colour = 1"]

QUERY_STRINGS = [
    "+the -spark",
    "title:lake rest",
    '"of the"',
    'text:"THE, of"  +a',
    "spar* the",
    "-the",
    '""',
]
QUERY_STRINGS += [
    '+"!" the',
    None,
    "",
    "a-b",
    '"open',
    "colour:the",
    "the**",
    '"a"b',
    "the\tof",
]
QUERY_STRINGS += ["+author:ann -title:tabl* 中文", "+ a"]

DEFINITIONS = [
    None,
    '{"match_all": {}}',
    '{"match_all": {"boost": 1}}',
    '{"match": {"text": "SPARK lake"}} x',
    '{"match": {"text": "SPARK lake"}}',
    '{"match": {"doc_type": "reply!"}}',
    '{"match": {"text": 42}}',
    '{"term": {"author": "Ann Lee"}}',
    '{"term": {"author": "a", "title": "b"}}',
    '{"range": {"view_count": {}}}',
    '{"range": {"view_count": {"gt": 0.5, "lte": 1e30, "gte": -7, "lt": 40}}}',
    '{"range": {"view_count": {"gt": "1"}}}',
    '{"range": {"view_count": {"gt": true}}}',
    '{"bool": {}}',
    '{"bool": {"must": {"match_all": {}}}}',
    '{"bool": {"must_not": [{"term": {"author": ""}}, {"range": {"view_count": {"lt": 3}}}]}}',
    '{"bool": {"must": [], "should": [{"match": {"title": "the"}},'
    ' {"bool": {"must_not": [{"match": {"text": "of"}}]}}]}}',
    '{"bool": {"must": [{"match": {"text": "the"}}], "should": [{"match": {"text": "zzzzzz"}}]}}',
    '{"bool": {"must": [{"match_all": {}}], "should": [{"nearby": {}}]}}',
    '{"bool": {"must_not": [' * 41 + '{"match": {"text": "the"}}' + "]}}" * 41,
]


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def address(self) -> dict:
        if self.random() < 0.3:
            return {"index_name": "main", "doc_type": "note", "doc_id": "hot"}
        return {
            "index_name": self.choice(INDICES),
            "doc_type": self.choice(TYPES),
            "doc_id": self.choice(IDS),
        }

    def time(self) -> datetime:
        return START_TIME + timedelta(
            hours=9 * self.randrange(40), minutes=self.pick(0, 0, 45)
        )

    def ttl(self) -> int | None:
        return self.pick(
            None, None, 0, -1, 1, 32_400_000, 10**10, 3 * 10**14, 2**63 - 1, -(2**63)
        )

    def text(self, max_words: int = 14, extra_words: tuple = ()) -> str | None:
        if self.random() < 0.15:
            return self.pick(None, "", "?! ", "The spark of the lake.")
        rare_words = [*RARE_WORDS, *extra_words]
        words = [
            self.choice(self.pick(COMMON_WORDS, rare_words))
            for _ in range(self.randint(1, max_words))
        ]
        mixed_case = [self.pick(word, word, word.upper()) for word in words]
        return "".join(
            word + self.pick(" ", " ", ", ", "-", "_", "\n", " ", " ", '"\\', "🙂")
            for word in mixed_case
        )

    def search(self) -> dict:
        return {
            "q": self.text(self.pick(2, 3, 9), MISSPELT_WORDS),
            "default_op": self.pick(None, "OR", "XOR", "AND", "and"),
            "indices": self.pick(
                None,
                "",
                "_all",
                "main",
                "main, main ,articles-v1",
                "Main",
                "gone,old.2019",
            ),
            "doc_types": self.pick(
                None, None, "", "_all", "note", "Reply, émail", "note,note"
            ),
        }

    def source(self) -> dict:
        return {
            "author": self.pick(None, "", "Ann Lee", "ann", "50%_\\[x]", "the"),
            "title": self.text(3),
            "text": self.text(),
            "tags": self.pick(
                None, [], ["a"], ["b", "a"], ["a", "b"], [None, "A", "A"]
            ),
            "view_count": self.pick(None, 0, 3, -7, 40, 2**53 + 1),
            "attrs": self.choice(ATTRS),
        }

    def log(
        self, id_column: str, num_ids: int, make_row, timed: bool = True
    ) -> list[dict]:
        """Generate shuffled log rows with non-contiguous ids and some duplicates."""
        ids = self.sample(range(-5, 3 * num_ids), num_ids)
        timestamps = [
            {"sent_at": self.time(), "received_at": self.time()} if timed else {}
            for _ in ids
        ]
        rows = [
            {id_column: row_id, **time_fields, **make_row()}
            for row_id, time_fields in zip(ids, timestamps)
        ]
        rows += self.choices(rows, k=num_ids // 10)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    docs = _generate_stored_docs(rng)
    searches = rng.log("search_id", 150, lambda: _generate_search_request(rng))
    rated_search_ids = (
        [row["search_id"] for row in searches[:25]]
        + [searches[0]["search_id"]] * 12
        + [10**9]
    )
    return {
        "stored_docs": docs,
        "doc_changes": rng.log("seq", 600, lambda: _generate_change(rng, docs)),
        "bulk_requests": rng.log("request_id", 80, lambda: _generate_bulk_request(rng)),
        "message_requests": rng.log(
            "request_id", 200, lambda: _generate_message_request(rng)
        ),
        "get_requests": rng.log(
            "item_id", 200, lambda: _generate_get_request(rng), timed=False
        ),
        "search_requests": searches,
        "multi_search_requests": rng.log(
            "request_id", 40, lambda: _generate_multi_search_request(rng), timed=False
        ),
        "like_requests": rng.log(
            "like_id",
            150,
            lambda: _generate_more_like_this_request(rng, docs),
            timed=False,
        ),
        "registered_queries": [
            {"query_id": i, **_generate_registered_query(rng)} for i in range(80)
        ],
        "hit_ratings": rng.log(
            "rating_id",
            500,
            lambda: {
                "search_id": rng.choice(rated_search_ids),
                "doc_no": rng.randrange(-9, 70),
                "grade": rng.pick(None, 0, 1, 2, 3),
            },
            timed=False,
        ),
        "index_catalog": [
            {
                "index_name": "main",
                "index_state": "open",
                "aliases": ["live", None, "all.docs", "live"],
            },
            {
                "index_name": "articles-v1",
                "index_state": "closed",
                "aliases": ["articles", "all.docs"],
            },
            {
                "index_name": "articles-v3",
                "index_state": "open",
                "aliases": ["articles"],
            },
            {
                "index_name": "old.2019",
                "index_state": "frozen",
                "aliases": ["articles", "main"],
            },
            {"index_name": "empty", "index_state": "open", "aliases": None},
        ],
        "saved_searches": [
            {"saved_id": i, **row}
            for i, row in enumerate(_generate_saved_searches(rng))
        ],
        "documents": [
            {
                "doc_id": i,
                "text": rng.text(40),
                "lang": rng.pick("en", "fr", "xx", None),
                "source": rng.pick("web", None),
            }
            for i in range(400)
        ],
        "benchmark": [{"item_id": i, "text": rng.text(25)} for i in range(20)],
        "pages": [
            {"page_id": -1, "url": None},
            {"page_id": 2, "url": "https://example.com/"},
        ],
        "conversations": [
            {"conv_id": 1, "turn": None, "role": "user", "text": "made-up turn"}
        ]
        * 2,
        "query_requests": rng.log(
            "request_id", 240, lambda: _generate_query_request(rng)
        ),
        "events": [
            {"event_id": rng.randrange(40), "props": text}
            for text in (ATTRS + PROPS) * 2
        ],
        **_generate_order_tables(rng),
    }


def _generate_order_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def random_amount() -> float | None:
        return rng.pick(None, 1.0, 0.1 + 0.2, math.nan, -math.inf, 1e300)

    def random_name() -> str | None:
        return rng.pick(None, "", "é", "Z", "𠀀", "￿", 'line\n"two"\u2028')

    def random_key(num_keys: int) -> int | None:
        return rng.pick(None, 0, rng.randrange(num_keys + 2))

    return {
        "nation": [{"n_nationkey": i, "n_name": random_name()} for i in range(4)],
        "customer": [
            {"c_custkey": i, "c_name": random_name(), "c_nationkey": random_key(4)}
            for i in range(30)
        ],
        "part": [{"p_partkey": i, "p_name": random_name()} for i in range(20)],
        "orders": [
            {
                "o_orderkey": i,
                "o_custkey": random_key(30),
                "o_orderstatus": random_name(),
                "o_totalprice": random_amount(),
                "o_orderdate": rng.pick(
                    None,
                    START_TIME - timedelta(microseconds=1),
                    datetime(1, 1, 1),
                    rng.time(),
                ),
            }
            for i in range(-2, 1_100)
        ],
        "lineitem": [
            {
                "l_orderkey": rng.pick(7, -9, rng.randrange(1_200)),
                "l_partkey": random_key(20),
                "l_linenumber": random_key(1),
                "l_quantity": random_amount(),
                "l_extendedprice": random_amount(),
            }
            for _ in range(900)
        ],
    }


def _generate_stored_docs(rng: _RandomDataGenerator) -> list[dict]:
    addresses = {
        tuple(address.values()): address
        for address in (rng.address() for _ in range(320))
    }
    base_docs = [
        {**key, "parent_id": rng.pick(None, None, "gone", rng.choice(IDS))}
        for key in addresses.values()
    ]
    # Add a parent chain 70 levels deep and a cycle with a descendant outside it.
    edges = [(f"c{depth}", f"c{depth - 1}" if depth else "hot") for depth in range(70)]
    edges += [("l0", "l1"), ("l1", "l2"), ("l2", "l0"), ("l3", "l0"), ("self", "self")]
    base_docs += [
        {"index_name": "main", "doc_type": "note", "doc_id": child, "parent_id": parent}
        for child, parent in edges
    ]
    places = [
        None,
        {},
        {"city": "", "geo": {}},
        {"city": "Zürich", "geo": {"lat": math.nan, "lon": 0.1 + 0.2}},
    ]
    return [
        {
            "doc_no": doc_no,
            **base_doc,
            **rng.source(),
            "routing": rng.pick(None, "", "r"),
            "doc_version": rng.pick(0, 1, 1, 2, 5),
            "ts": rng.pick(
                None,
                START_TIME,
                START_TIME - timedelta(microseconds=1),
                datetime(2024, 3, 10, 2, 30),
                rng.time(),
            ),
            "ttl_ms": rng.ttl(),
            "place": rng.choice(places),
        }
        for doc_no, base_doc in enumerate(rng.sample(base_docs, len(base_docs)), -3)
    ]


def _generate_change(rng: _RandomDataGenerator, docs: list[dict]) -> dict:
    op = rng.pick(*["index"] * 3, *["create"] * 2, *["update"] * 4, "delete", "INDEX")
    stored_doc = rng.choice(docs)
    new_source = rng.source()
    return {
        "op": op,
        **rng.pick(rng.address(), {name: stored_doc[name] for name in rng.address()}),
        **rng.pick(*[{}] * 12, {"doc_id": None}, {"doc_id": ""}),
        "parent_id": rng.pick(None, None, None, "hot"),
        "doc_version": rng.pick(None, None, rng.randrange(-1, 9)),
        "version_type": rng.pick(None, "internal", "external", "External"),
        "ts": rng.pick(None, rng.time()),
        "ttl_ms": rng.ttl(),
        "doc": rng.pick(
            None,
            {},
            new_source,
            new_source,
            new_source,
            {name: stored_doc[name] for name in new_source},
        ),
        "set_fields": rng.pick(
            None,
            [],
            ["attrs"],
            ["attrs", None],
            ["Title", "text", "view_count"],
            list(new_source),
        ),
        "script": rng.pick(None, None, rng.choice(SCRIPTS[:3]), rng.choice(SCRIPTS)),
        "percolate": rng.pick(
            None, "*", "", "tag:a", "tag:", "tag:*", "watch.1", "w*", "*.*1", "a?"
        ),
    }


def _generate_search_request(rng: _RandomDataGenerator) -> dict:
    return {
        **rng.search(),
        "from_hit": rng.pick(None, None, -1, 0, 2, 1000),
        "page_size": rng.pick(None, -1, 0, 1, 3, 200),
        "min_score": rng.pick(None, None, math.nan, -1.0, 1.0, 1.5, 3.0, math.inf),
        "stats_tag": rng.pick(None, "", "web", "Web"),
    }


def _generate_query_request(rng: _RandomDataGenerator) -> dict:
    kind = rng.pick("sorted", "sorted", "fields", "fields", "alias", "alias", "purge")
    index_exprs = [
        None,
        "_all",
        "main",
        "live, gone",
        "articles",
        "a*s*",
        "all?docs",
        "*.2*,empty",
        "x*",
        "unlisted",
    ]
    index_expr = rng.choice(index_exprs)
    return {
        "kind": kind,
        **rng.search(),
        **({"indices": index_expr} if kind in ("alias", "purge") else {}),
        "ignore_indices": rng.pick(None, "missing", "missing", "none"),
        "search_fields": rng.pick(
            None, "_all", "title", "text, title,text", "author,colour", "Title"
        ),
        "hit_fields": rng.pick(None, "", "title", "attrs, view_count", "colour"),
        "sort_spec": rng.pick(
            None,
            "ts:desc",
            "title:desc, view_count",
            "author,colour:desc,ts:DESC,author:desc",
        ),
        "from_hit": rng.pick(None, -1, 0, 2, 1000),
        "page_size": rng.pick(None, -1, 0, 3, 200),
    }


def _generate_bulk_request(rng: _RandomDataGenerator) -> dict:
    lines = []
    for _ in range(rng.randrange(9)):
        doc_key = dict(zip(("_index", "_type", "_id"), rng.address().values()))
        metadata = {
            name: rng.pick(*[value] * 12, None, 7)
            for name, value in doc_key.items()
            if rng.random() < 0.85
        }
        source = json.dumps(
            {**rng.source(), "price": 2}, ensure_ascii=rng.pick(True, False)
        )
        duplicate_key_json = '{"title": 5, "text": "a", "text": "b"}'
        edge_case = rng.pick(
            '{"index": {}}',
            '{"delete": {"_id": "hot"}}',
            duplicate_key_json,
            "[]",
            source[:-1],
        )
        invalid_op = rng.pick(
            '{"update": {}}',
            '{"index": 1}',
            '{"delete": {}, "x": 1}',
            '{"delete": {}} x',
        )
        index_op = json.dumps({"index": metadata})
        delete_op = json.dumps({"delete": metadata})
        lines += rng.choices(
            [[index_op, source], [index_op, edge_case], [delete_op], [invalid_op]],
            [20, 8, 10, 1],
        )[0]
    lines += rng.pick([], [], [], ['{"index": {"_id": "last"}}'])
    body = rng.pick("\n", "\r\n", "\n \t\n").join(lines) + rng.pick("", "\n")
    return {
        "default_index": rng.pick(None, "main"),
        "default_type": rng.pick(None, "note"),
        "body": body or None,
    }


def _generate_message_request(rng: _RandomDataGenerator) -> dict:
    return {
        "http_method": rng.pick("POST", "POST", "GET", "GET", "GET", "DELETE", "get"),
        "user_name": rng.pick(None, "", " ann "),
        "doc_id": rng.pick(None, "", *["hot"] * 4, *"abcdef"),
        "text": rng.text(3),
    }


def _generate_get_request(rng: _RandomDataGenerator) -> dict:
    paths = [
        None,
        "",
        "place",
        " title , place.geo",
        "pla,Title",
        "place.geo.lat,text",
        "place.city.x",
    ]
    return {
        **rng.address(),
        **rng.pick(
            {},
            {},
            {"doc_type": None},
            {"doc_type": "_all"},
            {"doc_type": "_all"},
            {"doc_id": None},
        ),
        "parent_id": rng.pick(None, None, None, "hot", "gone"),
        "with_source": rng.pick(None, True, False),
        "source_include": rng.choice(paths),
        "source_exclude": rng.choice(paths),
    }


def _generate_multi_search_request(rng: _RandomDataGenerator) -> dict:
    lines = []
    for _ in range(rng.randrange(6)):
        search = rng.search()
        header = json.dumps(
            {
                "index": search["indices"],
                "type": rng.pick(search["doc_types"], ["note"]),
            }
        )
        query = {
            "query_string": {
                "query": search["q"],
                "default_operator": search["default_op"],
            }
        }
        body = json.dumps(
            {"query": query, "size": rng.pick(None, 0, 2, 2.0, "2", -1, 2**40)}
        )
        lines += [
            rng.pick(*[header] * 6, "{}", "index=?"),
            rng.pick(*[body] * 8, body[:-1], '{"query": 1}'),
        ]
    body = rng.pick("\n", "\r\n\n").join(lines + rng.pick([], [], ["{}"]))
    return {
        "default_indices": rng.pick(None, "main"),
        "default_types": rng.pick(None, "Reply"),
        "body": body or None,
    }


def _generate_more_like_this_request(
    rng: _RandomDataGenerator, docs: list[dict]
) -> dict:
    seed_doc, search = rng.choice(docs), rng.search()
    return {
        **rng.pick(
            rng.address(), *[{name: seed_doc[name] for name in rng.address()}] * 3
        ),
        **rng.pick({}, {}, {"doc_type": "_all"}),
        "like_fields": rng.pick(None, "title", "text", "title,text"),
        "max_query_terms": rng.pick(None, None, -1, 0, 2, 5),
        "min_term_freq": rng.pick(None, None, -1, 1, 2),
        "min_doc_freq": rng.pick(None, -1, 20),
        "max_doc_freq": rng.pick(None, None, -1, 30),
        "min_word_len": rng.pick(None, -1, 3),
        "max_word_len": rng.pick(None, None, -1, 5),
        "stop_words": rng.pick(None, [], ["THE", None]),
        "boost_terms": rng.pick(None, math.nan, -1.0, 0.0, 2.5),
        "percent_terms_to_match": rng.pick(
            None, None, math.nan, 0.0, 0.0, 0.5, 1.0, math.inf
        ),
        "search_indices": search["indices"],
        "search_types": search["doc_types"],
        "search_from": rng.pick(None, -1, 2),
        "search_size": rng.pick(None, -1, 0, 1, 1, 3),
    }


def _generate_registered_query(rng: _RandomDataGenerator) -> dict:
    return {
        **rng.search(),
        "index_name": rng.choice(INDICES),
        "query_name": rng.pick("watch.1", "watchx1", "Watch", "", "a?", "ab", "tag:a"),
        "tag": rng.pick(None, "", "a", "A", "*", "z"),
        "registered_at": rng.pick(None, rng.time()),
    }


def _generate_saved_searches(rng: _RandomDataGenerator):
    def random_flag() -> bool | None:
        return rng.pick(None, True, False)

    def random_field() -> str | None:
        return rng.pick(
            "author", "title", "text", "text", "doc_id", "_all", None, "colour"
        )

    for _ in range(40):
        yield {
            "kind": "scan",
            "indices": rng.pick(
                None,
                "_all",
                "main",
                "live, gone",
                "articles",
                "a*s*",
                "all?docs",
                "*.2*,empty",
                "x*,live",
            ),
            "doc_types": rng.search()["doc_types"],
            "expand_wildcards": rng.pick(None, "open", "closed", "all", "none", "ALL"),
            "ignore_unavailable": random_flag(),
            "allow_no_indices": random_flag(),
        }
        yield {
            "kind": "match",
            **rng.search(),
            **rng.pick({}, {}, {"q": "Ann Lee"}),
            "field_name": random_field(),
            "analyzer": rng.pick(None, "whitespace", "keyword", "Keyword"),
            "indices_boost": rng.pick(
                None,
                "",
                "main:0",
                "main:2, main:x ,articles-v1:0.5,main:3.",
                "main:2,main:4",
                "7",
            ),
        }
        yield {
            "kind": "compare",
            "field_name": rng.pick(
                None,
                "price",
                "stock",
                "client.build",
                "client",
                "list.x",
                "Price",
                "price.net",
            ),
            "compare_op": rng.pick("=", "<", "<=", ">", ">=", "!=", None),
            "q": rng.pick("1", "12.5", "-7", "80", "1e1", None),
            "lenient": random_flag(),
        }
    for kind, patterns in [
        ("prefix", [None, "", "SPA", "Ann ", "50%_\\", "d1", "the", "𠀀", "*"]),
        (
            "wildcard",
            [
                None,
                "",
                "*",
                "?",
                "?b",
                "*THE*of*",
                "A?n*",
                "*%_\\[x]",
                "%",
                "d?",
                "*e?",
                "s**k*",
                "*?o*o*",
            ],
        ),
    ]:
        for pattern in patterns * 3:
            request = {"kind": kind, "field_name": random_field(), "q": pattern}
            yield {
                **request,
                "analyze_wildcard": random_flag(),
                "lowercase_terms": random_flag(),
            }
    sort_specs = [
        None,
        "ts:desc",
        "title:desc, view_count",
        "author,colour:desc,ts:DESC,author:desc",
        "view_count:desc",
    ]
    for sort_spec in sort_specs * 3:
        pagination = {
            "from_hit": rng.pick(None, -1, 3, 5000),
            "page_size": rng.pick(None, -1, 0, 4, 500),
        }
        yield {
            "kind": "sort",
            "indices": rng.search()["indices"],
            "sort_spec": sort_spec,
            **pagination,
        }
    yield from (
        {"kind": "syntax", "q": q, "default_op": op}
        for q in QUERY_STRINGS
        for op in (None, "And")
    )
    yield from ({"kind": "json", "q": q} for q in DEFINITIONS)
    yield {"kind": "purge", "q": None}
    yield {"kind": "purge", "q": "the SPARK", "default_op": "and"}
    yield {
        "kind": "purge",
        "q": "of lake",
        "indices": "main, gone",
        "doc_types": "Reply",
    }
