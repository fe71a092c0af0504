"""Language, URL, secret, benchmark and toxicity operators on small rows built here."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rookline.llm import decontamination, hosts, languages, secrets, toxicity
from rookline.llm.texts import id_remainder
from rookline.sources import read_table

SCHEMA = "doc_id long, text string, score string"


def test_held_out_languages(spark, tiny):
    found = languages.document_languages(spark, tiny).join(read_table(spark, tiny, "documents").select("doc_id", "lang", "text"), "doc_id")
    rows = [r for r in found.collect() if r["held_out"] and re.search(r"[^\W\d_]{3}", r["text"] or "")]
    assert len(rows) > 20 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_odd_texts_have_a_defined_language(spark):
    known = spark.createDataFrame([(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string")
    model = languages.fit_languages(known.union(spark.createDataFrame([(90, None, "en"), (91, "x", None)], known.schema)))
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 ²!", "c"), (4, "漢字", "d"), (5, "dogs and cats", "e"), (6, "Hunde und " * 50_000, "f")], SCHEMA)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify(docs, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4] == ("de", pytest.approx(0.5)) and got[5][0] == "en" and got[6][0] == "de"
    nothing = languages.fit_languages(known.where("false"))
    assert {r["lang_pred"] for r in languages.identify(docs, nothing).collect()} == {"und"}


def test_a_rare_language_neither_wins_everywhere_nor_is_lost(spark, tiny):
    docs = read_table(spark, tiny, "documents").select("doc_id", "text", "lang").where("text rlike '[a-zA-Z]{3}'")
    rare = spark.createDataFrame([(-1, "bama kilo tuva rensa mofi zuda", "xx")], docs.schema)  # made-up words
    held_out = id_remainder("doc_id", 4) == 2
    model = languages.fit_languages(docs.where(~held_out).union(rare), most=60)
    rows = languages.identify(docs.where(held_out), model).collect()
    assert len(rows) > 20 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    unseen = spark.createDataFrame([(1, "tuva mofi bama", None)], docs.schema)
    assert languages.identify(unseen, model).first()["lang_pred"] == "xx"


def test_a_long_run_of_letters_is_judged_as_a_whole(spark):
    known = spark.createDataFrame([(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string")
    model = languages.fit_languages(known)
    run = "thecatandthedog" * 20 + "derhundunddiekatze" * 200
    assert languages.identify(spark.createDataFrame([(1, run, None)], SCHEMA), model).first()["lang_pred"] == "de"
    grams = {run[i : i + 5] for i in range(len(run) - 4)}
    assert grams == {w[i : i + 5] for w in languages.words_of(run) for i in range(len(w) - 4)}


def test_url_parts_and_rules(spark):
    urls = {
        "http://A.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://net?/es/": ("net", "", None, "allow"),
        "x://b.net/es/http://c": ("b.net", "/es/http://c", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "host string, bad boolean")
    got = hosts.filter_urls(pages, none).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(urls.values())


def test_reputation_shrinks_small_hosts_towards_their_domain(spark):
    outcomes = [("a.bad.org", True)] * 60 + [("b.bad.org", True)] * 55 + [("new.bad.org", True)] + [("one.good.org", True)]
    outcomes += [(f"h{i % 9}.good.org", False) for i in range(300)] + [("x.co.uk", False)] * 30 + [(None, True), ("x.co.uk", None)]
    got = {r["host"]: r for r in hosts.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert got["a.bad.org"]["bad_bound"] > hosts.BLOCK_RATE
    assert got["new.bad.org"]["bad_rate"] > got["one.good.org"]["bad_rate"]
    assert got["one.good.org"]["bad_bound"] < hosts.BLOCK_RATE and got["x.co.uk"]["pages"] == 30


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, long_token = "AKIA" + "Q7" * 8, "aB3" * 12
    texts = {
        f'é PASSWORD = "hunter22" {key} {"0af" * 9}': "assign:2:22,access:24:44,hex:45:72",
        "password: short token=abc": "",
        f"see {long_token} alone": "",
        f"user: alice99 {long_token}": "account:0:13,secret:14:50",
        f"user: alice99\n\n{long_token}": "",
        f"user: alice99{' word' * 100} {long_token}": "account:0:13,secret:514:550",
        "": "",
        None: "",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secret_spans string")
    got = secrets.find_secrets(docs).orderBy("doc_id").select(secrets.span_text("secret_spans")).collect()
    assert [r[0] for r in got] == list(texts.values())
    clean = secrets.mask_secrets(docs).orderBy("doc_id").collect()
    assert clean[0]["text"] == 'é [secret]" [secret] [secret]' and clean[1]["text"] == list(texts)[1] and clean[-1]["text"] is None


def by_hand(text: str, items: dict) -> tuple[int, int, list]:
    """Contamination of one text by comparing every window with every item."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    doc, hit, found = words(text), set(), set()
    for name, item in items.items():
        w = words(item)
        size = min(13, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block", [2_000_000, 150])
def test_contamination_equals_comparison_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEM_CHARS", block)
    long_item = " ".join(f"w{i}É" for i in range(30))
    items = {10: long_item, 9: "Short, item", 8: "", 7: None, 6: long_item.upper().replace("É", "É") + " more", 5: "two two two"}
    texts = ["x " * 40 + "W3É-" + " ".join(f"w{i}É" for i in range(4, 20)), "short item", "a short  ITEM!", "two " * 9, long_item[:60], "", None, "z " * 500 + long_item]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    got = decontamination.find_contamination(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        n, hit, found = by_hand(text, items)
        assert (row["n_words"], row["n_hit"], row["items"]) == (n, hit, found)
        assert row["contaminated"] == (hit > 0 and 20 * hit >= n)


def test_held_out_toxicity(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    clean = [r["score"] for r in rows if not r["toxic"]]
    toxic = [r["score"] for r in rows if r["toxic"]]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.75


def test_swapping_identity_terms_barely_moves_scores():
    # Made-up labelled sentences in which one group is mentioned mostly in toxic ones.
    texts = [["awful", "muslim", f"a{i % 7}"] for i in range(40)] + [["nice", "christian", f"a{i % 7}"] for i in range(40)] + [["awful", f"a{i % 7}"] for i in range(10)]
    labels = np.array([1.0] * 40 + [0.0] * 40 + [1.0] * 10)
    gap = lambda m: abs(m.word_weight("muslim") - m.word_weight("christian"))
    plain, fair = toxicity.train(texts, labels, swap_penalty=0), toxicity.train(texts, labels)
    assert gap(fair) < 0.2 * gap(plain) and fair.word_weight("awful") > fair.word_weight("nice")


def test_toxicity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "bad " * 100_000, "x")], SCHEMA)
    got = toxicity.score_toxicity(docs, toxicity.ToxicityModel(-1.0, {"bad": 3.0})).orderBy("doc_id").collect()
    assert [r["predicted"] for r in got] == [0, 0, 1] and got[0]["score"] == got[1]["score"]
    assert toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int")).weights == {}


def test_split_by_id(spark):
    import zlib

    got = spark.range(50).select("id", id_remainder("id", 4).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 4 for r in got)


def test_reputation_equals_the_formula_by_hand(spark):
    # Made-up outcomes: (pages, bad ones) of hosts below two domains of one suffix.
    hosts_of = {"a.x.org": (40, 38), "b.x.org": (3, 1), "c.y.org": (50, 1), "d.y.org": (2, 2), "10.0.0.1": (30, 29), "192.168.0.1": (30, 0)}
    rows = [(h, i < bad) for h, (n, bad) in hosts_of.items() for i in range(n)]
    got = {r["host"]: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}

    def shrink(groups, priors):
        spread = sum(n * (b / n - priors[g]) ** 2 for g, (n, b) in groups.items())
        coins = {g: priors[g] * (1 - priors[g]) for g in groups}
        least, most = sum(coins.values()), sum(n * coins[g] for g, (n, _) in groups.items())
        strength = 1 / min(1 / 3, max(0.01, (spread - least) / (most - least))) - 1
        return {g: (b + strength * priors[g]) / (n + strength) for g, (n, b) in groups.items()}, strength

    domain = {h: h if h[0] in "12" else h[2:] for h in hosts_of}
    suffix = {d: "" if d[0] in "12" else "org" for d in domain.values()}
    total = lambda below, of: {g: tuple(sum(v[i] for k, v in below.items() if of[k] == g) for i in (0, 1)) for g in set(of.values())}
    domains = total(hosts_of, domain)
    suffixes = total(domains, suffix)
    every = [sum(v[i] for v in hosts_of.values()) for i in (0, 1)]
    means, _ = shrink(suffixes, dict.fromkeys(suffixes, (every[1] + 0.5) / (every[0] + 1)))
    means, _ = shrink(domains, {d: means[suffix[d]] for d in domains})
    means, strength = shrink(hosts_of, {h: means[domain[h]] for h in hosts_of})
    for host, mean in means.items():
        sd = (mean * (1 - mean) / (hosts_of[host][0] + strength + 1)) ** 0.5
        assert (got[host]["bad_rate"], got[host]["bad_bound"]) == (pytest.approx(mean), pytest.approx(mean - hosts.BOUND_SDS * sd))
    assert got["10.0.0.1"]["bad_bound"] > hosts.BLOCK_RATE > got["192.168.0.1"]["bad_rate"]


def test_registered_domains(spark):
    expected = {"a.b.co.uk": ("co.uk", "b.co.uk"), "www.x.com.ar:80": ("com.ar", "x.com.ar"), "me@x.io": ("io", "x.io"), "co.uk": ("uk", "co.uk"), "10.0.0.1": ("", "10.0.0.1"), "": ("", "")}
    rows = spark.createDataFrame([(h,) for h in expected], "host string").select("host", *hosts.host_levels(hosts.F.col("host"))).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_hosts_are_blocked_by_their_outcomes(spark):
    outcomes = spark.createDataFrame([(f"{h}.example.net", h == "bad") for h in ("bad", "fair", "good") for _ in range(40)], "host string, bad boolean")
    pages = spark.createDataFrame([("https://bad.example.net/x",), ("https://good.example.net/x",), ("https://new.example.net/x",)], "url string")
    assert [r["verdict"] for r in hosts.filter_urls(pages, outcomes).orderBy("url").collect()] == ["block", "allow", "allow"]
    assert hosts.filter_urls(pages.where("false"), outcomes.where("false")).count() == 0


def test_harmless_text_beside_weak_parts_stays():
    link, token = "https://en.wikipedia.org/wiki/List_of_Presidents_2024", "Zk3" + "qR7x" * 6  # the token is made up
    for text in (link, f"See {link} and https://example.org/a, also {link}.", f"See https://example.org/data and commit {token}.", "username: alice99, IMG_20230415_HolidayAtTheBeach2023.jpg"):
        assert secrets.masked(text) == text
    assert secrets.masked(f"login: robot at https://example.org/a with {token}") == "login: robot at https://example.org/a with [secret]"
    assert secrets.masked(f"login: robot, https://example.org/{token}").count("[secret]") == 1
    assert secrets.masked(f"login: {token}") == f"login: {token}"


def test_base_spans_equal_a_plain_search():
    # Made-up texts from pieces of credentials, compared with the patterns tried at every place in turn.
    import random

    draw = random.Random(4)
    pieces = ["password", "Token", "api_key", "apikey", "=", ": ", "'", '"', " ", "AKIA", "Q7" * 8, "0af" * 8, "x", "abc123", "\n", "é", "."]
    kinds = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    for _ in range(3_000):
        text, want = "".join(draw.choices(pieces, k=draw.randint(1, 12))), []
        for place, (pattern, long_enough) in enumerate(kinds.values()):
            at = 0
            while at < len(text):
                if m := re.compile(pattern).match(text, at):
                    want += [(m.start(), place, m.end())] if long_enough(m) else []
                at = m.end() if m else at + 1
        assert secrets.base_spans(text) == [(s, e, list(kinds)[k]) for s, k, e in sorted(want)], text


def test_languages_without_a_repeated_word(spark):
    rows = spark.createDataFrame([(1, "one two", "en"), (2, "eins zwei", "de")], "doc_id long, text string, lang string")
    model = languages.fit_languages(rows)
    assert [r["lang_pred"] for r in languages.identify(rows, model).orderBy("doc_id").collect()] == ["en", "de"]
