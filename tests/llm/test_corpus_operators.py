"""Every corpus operator against a brute-force version, an exact round trip or known answers, odd rows included."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsift.llm import decontaminate, fingerprints, jaccard_join, line_dedup, packing, secrets, token_files, toxicity, url_filter, warc

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string, n long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, nulls, empty, blank and long ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 120]))]
        rows.append(" ".join(words))
        for _ in range(i % 4):
            near = list(words)
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
            rows.append("\n".join(" ".join(near[k:k + 20]) for k in range(0, len(near), 20)))
    rows += [None, "", " \t\n ", rows[0], rows[0], "a  b \n\n c", " ".join(rng.choice(vocabulary) for _ in range(30_000))]
    return [(i * 3, t, i) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(5)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def linked_texts(texts):
    """The shingle set of each id, and the smallest id of its group, from comparing all pairs."""
    sets = {}
    for i, text, _ in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}

    def top(i):
        return i if group[i] == i else top(group[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return sets, {i: top(i) for i in sets}


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets, top = linked_texts(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), top[i]) for i, s in sets.items()}
    kept = [r["doc_id"] for r in jaccard_join.one_per_group(docs).collect()]
    assert sorted(kept) == sorted(i for i in sets if top[i] == i)
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_truncated_copies_of_grouped_texts_match_brute_force(spark):
    # Made-up texts: each with near copies, and copies cut so short that the shortest links only with another cut one.
    rng, rows = random.Random(7), []
    for i in range(150):
        words = [f"t{i}w{k}" for k in range(104)]
        for _ in range(3):
            near = list(words)
            near[rng.randrange(104)] = "changed"
            rows.append(near)
        rows += [words, words[:84], words[:69]]
    texts = [(i, " ".join(words), 0) for i, words in enumerate(rows)]
    sets, top = linked_texts(texts)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(spark.createDataFrame(texts, DOCS)).collect()}
    assert found == top


def test_crowds_near_the_threshold_match_brute_force(spark):
    # Made-up texts: edited copies of one text, of which some just link with others and some just fail to.
    rng, texts = random.Random(11), []
    for i in range(500):
        words = [f"w{k}" for k in range(200)]
        for at in rng.sample(range(200), rng.choice([3, 6, 8, 9, 12])):
            words[at] = f"changed{i}"
        texts.append((i, " ".join(words), 0))
    _, top = linked_texts(texts)
    assert 20 < len(set(top.values())) < 480
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(spark.createDataFrame(texts, DOCS)).collect()}
    assert found == top


def test_near_duplicates_accept_null_and_repeated_ids(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(None, text, 1), (5, text, 1), (5, text, 1), (None, None, 1)], DOCS)
    found = sorted(map(tuple, jaccard_join.near_duplicate_groups(rows).collect()), key=repr)
    assert found == sorted([(None, 3, 5), (5, 3, 5), (5, 3, 5), (None, 0, None)], key=repr)


def test_benchmark_passages_match_brute_force(spark, docs, texts, empty):
    rng = random.Random(5)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, None), (2, ""), (None, "word1 word2"), (7, "Word3"), (7, "nowhere at all")]
    for i in range(20):
        words = split(rng.choice(texts)[1])
        at = rng.randrange(max(1, len(words) - 12))
        items.append((10 + i, ", ".join(words[at:at + 12])))
    patterns = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            patterns[tuple(words[k:k + 10])].add(item)
    expected = {}
    for i, text, _ in texts:
        words, hit, ids = split(text), set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k:k + size])) in patterns:
                    hit.update(range(k, k + size))
                    ids |= patterns[window] - {None}
        expected[i] = (len(words), len(hit), sorted(map(str, ids)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (8_000_000, 100):  # one block of patterns, and many
        found = decontaminate.find_items(docs.withColumn("hits", F.lit(1)), table, block_chars=block)
        assert {r["doc_id"]: (r["hits"]["n_words"], r["hits"]["n_hit"], r["hits"]["item_ids"]) for r in found.collect()} == expected
    clean = decontaminate.without_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not h for _, h, _ in expected.values())
    assert decontaminate.find_items(empty, table).count() == 0
    assert decontaminate.without_contaminated(docs, table.limit(0)).count() == len(texts)


def test_repeated_lines(spark, empty):
    a = "the quick brown fox jumps over the lazy dog near the river"
    rows = [(4, f"keep\n{a}\nkeep", 0), (2, f"{a}!\nkeep", 0), (9, a.replace("quick", "slow"), 0), (10, a.replace("lazy ", ""), 0),
            (11, a.replace("quick", "slow").replace("river", "sea"), 0), (12, "a b c d\na b c d", 0), (13, "A B C D E\r\na, b c d e", 0), (14, None, 0), (15, "", 0)]
    found = {r["doc_id"]: r["lines"] for r in line_dedup.repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    # 11 differs in two words from the first line, but in one from that of 9.
    assert found == {4: [0, 1, 2], 9: [0], 10: [0], 11: [0], 12: [1], 13: [1]}
    rest = {r["doc_id"]: (r["text"], r["gone"]) for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, DOCS), removed="gone").collect()}
    assert rest[4] == ("", 3) and rest[12] == ("a b c d", 1) and rest[2] == (f"{a}!\nkeep", 0) and rest[14] == (None, 0) and len(rest) == len(rows)
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_short_and_unspaced_lines_repeat(spark):
    # Made-up lines: of a single word, of five with one changed, and in scripts without spaces.
    rows = [(1, "Menu\n--\nsee you at the station\n今天的天气非常好\nสวัสดีครับ\n東京", 0),
            (2, "menu!\n--\nsee you at the harbour\n今天的天气非常坏\nสวัสดีครับ\n大阪", 0), (3, "昨夜他们去了海边\n東京\nsee you there", 0)]
    found = {r["doc_id"]: r["lines"] for r in line_dedup.repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {2: [0, 2, 3, 4], 3: [1]}


def test_packing_keeps_every_token_once(docs, texts, empty):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack(docs, VOCABULARY).toPandas()
    for i, text, _ in texts:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.tokens), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]] and window.length.sum() <= 1024
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_windows_are_nearly_full():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 1024) for _ in range(700)]
    windows = packing.windows_of(sizes, 1024)
    assert len(windows) == -(-sum(sizes) // 1024)
    assert sum(length for w in windows for _, _, length in w) == sum(sizes)


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), VOCABULARY)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).toPandas().sort_values("id")
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    assert found.id.tolist() == [i for i, _, _ in texts]
    for (_, text, _), row in zip(texts, found.itertuples()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.start == start and np.frombuffer(row.tokens, np.uint32).tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), VOCABULARY)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_token_block_is_noticed():
    segment = token_files.encode_segment(np.arange(5000, dtype=np.uint32) % 97)
    segment["words"] = b"\1" + segment["words"][1:]
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(segment)


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/x\r\ny", page), (2, "http://b", page), (3, None, page), (4, "http://c", "short"), (5, "http://d", "short"), (6, "http://e", None), (None, "http://f", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r["target_uri"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == 7 and not any(r["error"] for r in found.values())
    assert bytes(found[None]["payload"]).decode() == page and found[None]["record_type"] == "response"
    assert found["http://b"]["refers_to"] == "urn:page:3" and found["http://b"]["payload_digest"] == hashlib.sha1(page.encode()).hexdigest()
    assert found["http://a/x%0D%0Ay"]["payload_bytes"] == len(page.encode()) and found["http://e"]["payload_bytes"] == 0
    assert {found[u]["record_type"] for u in ("http://c", "http://d", "http://e", "http://f")} == {"response"}
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    rows = [(1, 'Password = "abcdefgh" token: short', 0), (2, 'k = "a8Xk29Lq0ZpW1"\napi_secret_value = k', 0), (3, "é AKIAABCDEFGHIJKL12 " + "0f" * 16, 0), (4, None, 0), (5, "", 0)]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: [("assign", 0, 20)], 2: [("named", 5, 18)], 3: [("access", 2, 20), ("hex", 21, 53)], 4: [], 5: []}


def test_every_piece_of_a_joined_secret_is_found():
    # The key is made up for the test.
    pieces = ["a8Xk", "29Lq", "0ZpW", "1vRt", "7YcM", "4nHs", "6GdJ", "3bFe", "5uKo", "8iTz"]
    text = "k = " + " + ".join(f'"{p}"' for p in pieces) + "\napi_secret_value = k"
    assert [text[s["start"]:s["end"]] for s in secrets.find_in(text)] == pieces
    doubled = 'k = "a8Xk29Lq0ZpW1"\n' + "k = k + k\n" * 60 + "api_secret_value = k"
    assert [(s["start"], s["end"]) for s in secrets.find_in(doubled)] == [(5, 18)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://WWW.Example.ORG/es/1?q": "example.org/es/", "http://example.org/en": "org/", "http://notexample.org/es/": "org/", "http://a.com/de/x": "com/de/",
            "http://a.com/fr": None, "http://org": None, "no scheme": None, None: None}
    pages = spark.createDataFrame([(u, "x") for u in urls for _ in range(30)], "url string, host string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == 30 * len(urls)
    assert {r["url"]: r["rule"] for r in found} == urls
    assert {r["verdict"] for r in found if r["rule"] in ("example.org/es/", "com/de/")} == {"block"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_fingerprints(docs, empty):
    band = fingerprints.lexicon(docs, least=0.01, most=0.5)
    found = {r["doc_id"]: r for r in fingerprints.with_fingerprint(docs, band).collect()}
    same = collections.defaultdict(set)
    for r in found.values():
        same[r["text"]].add(tuple(r["fingerprint"]))
    assert all(len(prints) == 1 for prints in same.values())
    assert len({next(iter(p)) for t, p in same.items() if t and len(t) > 500}) > 20
    assert fingerprints.lexicon(empty) == [] and fingerprints.with_fingerprint(empty, []).count() == 0


def test_lexicon_holds_the_whole_band(spark):
    text = " ".join(f"word{i}" for i in range(21_000))
    assert len(fingerprints.lexicon(spark.createDataFrame([(1, text, 0), (2, text, 0)], DOCS))) == 21_000


def test_toxicity_learns_terms_and_misspellings(spark):
    # Insults here are nonsense words made up for the test.
    rng = random.Random(2)
    plain = [f"plain{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            words[5] = words[20] = rng.choice(["grumbold", "snarfelt"])
        rows.append((i, " ".join(words), 0))
        labels.append((i, int(i % 4 == 0)))
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, marks)
    new = spark.createDataFrame([(1, "you grumbxld snarfelt plain1", 0), (2, "plain1 plain2", 0), (3, None, 0), (4, "", 0)], DOCS)
    scores = {r["doc_id"]: r["toxicity"]["score"] for r in toxicity.score(new, model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4])
    assert toxicity.Trie({"grumbold": 2.0}).match("grumbld") == (0.0, 2.0)
    assert [r["doc_id"] for r in toxicity.without_toxic(new, model).orderBy("doc_id").collect()] == [2, 3, 4]
    assert toxicity.learn(docs, marks.limit(0)) is None and toxicity.without_toxic(new, None).count() == 4
