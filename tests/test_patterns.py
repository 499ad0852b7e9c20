"""Pattern, substring and prefix matching at scale, checked against plain Python. All texts are synthetic."""

import math
import random
import re

import pytest

from sparkdocs.jobs import discovery, matching, search
from sparkdocs.sources.tables import read_table
from tests.brute_force import terms
from tests.support import Tables, assert_same_rows, get_query_plan, collect_tuples


def store(texts: list[str | None], indices: int = 1) -> list[dict]:
    return [
        {
            "doc_no": doc_no,
            "index_name": f"i{doc_no % indices}",
            "doc_type": "note",
            "doc_id": "",
            "text": text,
        }
        for doc_no, text in enumerate(texts)
    ]


@pytest.mark.parametrize("kind", ["prefix", "wildcard"])
def test_large_pattern_table_uses_one_scan_and_is_not_collected(
    spark, tmp_path, monkeypatch, kind
):
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def spy_collect(df) -> list:
        collected_rows.extend(rows := original_collect(df))
        return rows

    rng, long_text = random.Random(3), "é" * 100
    texts = [random_string("abcé中 \n\\", 0, 25) for _ in range(200)] + [
        long_text + "a",
        long_text + "b",
        "a" + long_text,
        "b" + long_text,
    ]
    patterns = [random_string("abcé中\\*?", 3, 8) for _ in range(10_000)] + [
        "",
        "*",
        "??",
        long_text + "a",
        "a*" + long_text,
    ] * 2
    saved_searches = [
        {
            "saved_id": saved_id,
            "kind": kind,
            "field_name": "text",
            "q": q,
            "analyze_wildcard": saved_id % 2 == 1,
        }
        for saved_id, q in enumerate(patterns)
    ]
    tables = Tables.write(
        tmp_path, stored_docs=store([*texts, None]), saved_searches=saved_searches
    )
    expected = []
    doc_values = [([text], terms(text)) for text in texts]
    for saved_id, q in enumerate(patterns):
        wildcards, suffix = (
            ({"*": ".*", "?": "."}, "") if kind == "wildcard" else ({}, ".*")
        )
        fullmatch = re.compile(
            "".join(wildcards.get(char, re.escape(char)) for char in q) + suffix,
            re.DOTALL,
        ).fullmatch
        expected += [
            (saved_id, doc_no)
            for doc_no, values in enumerate(doc_values)
            if any(map(fullmatch, values[saved_id % 2]))
        ]
    dataframe_cls = type(spark.range(0))
    collected_rows = []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    matches = getattr(matching, f"{kind}_match")(spark, tables.folder)
    assert len(collected_rows) < 200 and all(
        isinstance(value, int) for row in collected_rows for value in row
    )
    assert len(re.findall(r"FileScan.*\[doc_no#", get_query_plan(matches))) == 1
    assert len(expected) > 500
    assert_same_rows(matches, expected)


def test_finds_word_inside_chinese_sentence(spark, tmp_path):
    def bm25_score(tf: int, doc_freq: int, doc_len: int) -> float:
        return (
            math.log(1 + (4.5 - doc_freq) / (doc_freq + 0.5))
            * 2.2
            * tf
            / (tf + 1.2 * (0.25 + 0.75 * doc_len / 7))
        )

    texts = [
        "我在北京大学学习中文",
        "北京欢迎你，北京！",
        "东北。京都很美哈",
        "哈哈哈哈",
        "。",
        None,
    ]
    queries = [
        ("北京", None),
        ("大学 北京", "AND"),
        ("哈哈", None),
        ("北京大学学习", None),
        ("北京大学学生", None),
    ]
    searches = [
        {"search_id": i, "q": q, "default_op": operator}
        for i, (q, operator) in enumerate(queries)
    ]
    tables = Tables.write(tmp_path, stored_docs=store(texts), search_requests=searches)
    expected = [
        (0, 1, 1, bm25_score(2, 2, 7), 2),
        (0, 2, 0, bm25_score(1, 2, 10), 2),
        (1, 1, 0, bm25_score(1, 2, 10) + bm25_score(1, 1, 10), 1),
        (2, 1, 3, bm25_score(3, 1, 4), 1),
        (3, 1, 0, bm25_score(1, 1, 10), 1),
    ]
    assert_same_rows(search.unspaced_text_search(spark, tables.folder), expected)


def test_top_completion_across_indices_need_not_rank_first_in_any_index(
    spark, tmp_path
):
    texts = ["ab ac", "ad ac", "ae ac"] * 2 + ["ab", "ad", "ae a"]
    searches = [
        {"search_id": 1, "q": "x Ac", "indices": "i2, i0,i0"},
        {"search_id": 2, "q": "a", "indices": "i1"},
    ]
    tables = Tables.write(
        tmp_path, stored_docs=store(texts, indices=3), search_requests=searches
    )
    completions = discovery.complete_prefixes(spark, tables.folder, size=1)
    assert_same_rows(
        completions, [(1, "a", 1, "ac", 4), (1, "ac", 1, "ac", 4), (2, "a", 1, "ad", 3)]
    )


def test_few_infix_patterns_do_not_explode_texts_into_all_substrings(
    spark, tmp_path, monkeypatch
):
    def spy_join(df, lookup_df, on):
        join_input_counts.append(df.count())
        return df.join(lookup_df, on)

    texts = [
        " ".join(map(str, range(start, start + 500))) for start in (0, 1_000, 1_200)
    ]
    join_input_counts = []
    patterns = ["*1100*1400*", "*1300*"]
    saved_searches = [
        {"saved_id": i, "kind": "wildcard", "field_name": "text", "q": q}
        for i, q in enumerate(patterns)
    ]
    tables = Tables.write(
        tmp_path, stored_docs=store(texts), saved_searches=saved_searches
    )
    monkeypatch.setattr("sparkdocs.operators.patterns.join_wanted", spy_join)
    assert_same_rows(
        matching.wildcard_match(spark, tables.folder), [(0, 1), (1, 1), (1, 2)]
    )
    assert join_input_counts == [len(texts)]
