"""Documents without ids stay apart, long texts take time in proportion, and encoders may forget words."""

import time

import pyarrow as pa
import pytest
from claimsift.llm import jaccard_join, jobs, line_dedup, secrets, tokens
from tests.llm.test_corpus_operators import VOCABULARY

WORDS = [f"word{i}" for i in range(60)]
FIRST, SECOND = " ".join(WORDS[:30]), " ".join(WORDS[30:])


def test_documents_without_ids_are_told_apart_by_their_texts(spark):
    near = FIRST.replace("word29", "other")
    rows = [(None, FIRST), (None, near), (None, SECOND), (None, None), (4, SECOND + " more"), (5, "a text of its own"), (5, "another one with the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jaccard_join.one_per_group(docs).collect()]
    assert len(kept) == 5 and sum(r in kept for r in rows[:2]) == 1
    assert {(None, None), *rows[4:]} < set(kept) and rows[2] not in kept  # of a group, the document with an id stays


def test_lines_of_documents_without_ids_go_only_where_they_repeat(spark):
    rows = [(None, f"{FIRST}\n{SECOND}"), (None, f"alpha beta gamma delta epsilon\n{FIRST}"), (7, f"zeta eta theta iota kappa\n{SECOND}")]
    got = {r["text"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    lines = sorted(line for text in got for line in text.split("\n") if line)
    assert lines == sorted([FIRST, SECOND, "alpha beta gamma delta epsilon", "zeta eta theta iota kappa"])


def test_a_page_without_an_id_is_archived(spark, tmp_path):
    rows = [(None, "http://a.example/", "x" * 2000), (3, "http://b.example/", "x" * 2000), (4, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"]) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {None: (2000, "response"), 3: (2000, "response"), 4: (0, "response")}


@pytest.mark.parametrize("name", ["piece", "api_secret"])
def test_a_value_joined_from_very_many_pieces(name):
    # Invented values, one piece a line.
    text = f'{name} = "kP7"\n' + "\n".join(f'{name} = {name} + "q{i}Z"' for i in range(20_000)) + f"\nauth_token = {name}"
    start = time.process_time()
    found = [s for s in secrets.find_in(text) if s["kind"] == "named"]
    assert time.process_time() - start < 20
    assert len(found) == 20_001 and all(s["score"] >= secrets.MIN_SCORE for s in found)


def test_an_encoder_that_forgets_words_encodes_alike(monkeypatch):
    texts = [f"{FIRST}\nline {i}, é\n\n{SECOND} x{i}" for i in range(200)]
    whole = tokens.WordEncoder(VOCABULARY)
    expected, bounds = whole.encode(pa.array(texts))
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    forgetful = tokens.WordEncoder(VOCABULARY)
    for i in range(0, 200, 10):
        ids, _ = forgetful.encode(pa.array(texts[i:i + 10]))
        assert ids.tolist() == expected[bounds[i]:bounds[i + 10]].tolist()
    plain = whole._tokenizer.encode(texts[7], add_special_tokens=False).ids
    assert plain == expected[bounds[7]:bounds[8]].tolist()
