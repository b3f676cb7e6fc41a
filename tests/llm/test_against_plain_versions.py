"""Archives, secret patterns, URL rules and repeated lines against plain versions that try everything.  All rows are made up."""

import hashlib
import random

import pytest

from claimsift.llm import line_dedup, secrets, url_filter, warc


def test_archived_pages_match_grouping_in_memory(spark, tmp_path):
    rng = random.Random(3)
    bodies = [None, "", "short", "é" * 499, "é" * 500, "x" * 999, "x" * 1000, "<p>" + "long text " * 3000]
    pages = [(i, f"http://a.example/{i}", rng.choice(bodies)) for i in rng.sample(range(1000), 120)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5), f"{tmp_path}/archives")
    last = {}
    for i, _, body in pages:
        last[body] = max(i, last.get(body, i))
    expected = set()
    for i, _, body in pages:
        payload = (body or "").encode()
        again = len(payload) >= 1000 and last[body] != i
        expected.add((f"urn:page:{i}", len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", f"urn:page:{last[body]}" if again else None))
    rows = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    assert len(rows) == len(pages) and {(r["record_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == expected


def run_of(text, at, allowed):
    end = at
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"


def plain_spans(text):
    """The spans of the three patterns, by trying every place in turn."""
    spans = []

    def assigned(at):
        word = next((w for w in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:at + len(w)].lower() == w), None)
        if not word:
            return None
        end = at + len(word)
        end += text[end:end + 1] in ("'", '"')
        end = run_of(text, end, " ")
        if text[end:end + 1] not in (":", "="):
            return None
        end = run_of(text, end + 1, " ")
        end += text[end:end + 1] in ("'", '"')
        stop = run_of(text, end, DIGITS + LOWER + LOWER.upper() + "+/_.=-")
        return (stop, stop - end >= 8) if stop > end else None

    def access(at):
        stop = run_of(text, at + 4, LOWER.upper() + DIGITS)
        return (stop, stop - at >= 16) if text[at:at + 4] == "AKIA" and stop > at + 4 else None

    def hexadecimal(at):
        stop = run_of(text, at, DIGITS + "abcdef")
        return (stop, stop - at >= 32) if stop > at else None

    for kind, match in (("assign", assigned), ("access", access), ("hex", hexadecimal)):
        at = 0
        while at < len(text):
            found = match(at)
            if found and found[1]:
                spans.append((kind, at, found[0]))
            at = found[0] if found else at + 1
    return sorted(spans, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_secret_patterns_match_trying_every_place():
    rng = random.Random(8)  # made-up pieces of credentials
    pieces = ["password", "PassWd", "secret", "TOKEN", "api", "_", "key", ":", "=", " ", "'", '"', "abcdef12", "Zz9/+", "AKIA", "ABCDEF123456", "0123456789abcdef", "é", "\n", "-"]
    found = 0
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        spans = [(s["kind"], s["start"], s["end"]) for s in secrets.find_in(text) if s["kind"] != "named"]
        assert spans == plain_spans(text), text
        found += len(spans)
    assert found > 500


@pytest.mark.parametrize("rows", [0, 3000])
def test_url_rules_match_trying_every_rule(spark, rows):
    rng = random.Random(6)
    host = lambda: ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randrange(1, 4)))
    path = lambda: "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))
    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [(i, rng.choice([f"http://{host().upper()}{path()}?q#f", f"https://{host()}", "http://a.org/x", "no address", None])) for i in range(rows)]

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        name, slash, tail = rest.partition("/")
        name, tail = name.lower(), slash + tail
        fitting = [(len(h) + len(p), len(h), h + p, v) for (h, p), v in rules.items() if (name == h or name.endswith("." + h)) and tail.startswith(p)]
        return name, tail, *(max(fitting)[2:] if fitting else (None, "allow"))

    judged = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"),
                                   spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string"))
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()} == {i: judge(url) for i, url in urls}


def test_repeated_lines_match_comparing_all_lines(spark):
    rng = random.Random(12)
    stock = [rng.choices("abcdefgh", k=rng.randrange(1, 12)) for _ in range(40)]

    def line():
        words = list(rng.choice(stock))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = rng.choices("abcdefgh", k=rng.randrange(2))
        return words

    texts = [(i, [line() for _ in range(rng.randrange(6))]) for i in range(150)]
    near = lambda a, b: (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
                         or abs(len(a) - len(b)) == 1 and any(max(a, b, key=len)[:k] + max(a, b, key=len)[k + 1:] == min(a, b, key=len) for k in range(max(len(a), len(b)))))
    earlier, expected = [], {}
    for i, lines in texts:
        for at, words in enumerate(lines):
            if words and any(words == other or min(len(words), len(other)) >= 5 and near(words, other) for other in earlier):
                expected.setdefault(i, []).append(at)
            earlier.append(words)
    docs = spark.createDataFrame([(i, "\n".join(" ".join(words) for words in lines)) for i, lines in texts], "doc_id long, text string")
    assert {r["doc_id"]: r["lines"] for r in line_dedup.repeated_lines(docs).collect()} == expected
