"""Corpus operators against brute-force versions and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from marquee.llm.bpe import encode_and_decode
from marquee.llm.html_text import extract_main_text, main_text
from marquee.llm.language_mix import learn_languages, predict_languages
from marquee.llm.mixing import mix_sources
from marquee.llm.ngram_join import link_similar
from marquee.llm.quality import judge_quality
from marquee.llm.repeated_passages import WINDOW, remove_repeated_passages
from marquee.llm.secret_examples import invented_findings
from marquee.llm.secrets import describe_examples, find_candidates, keep_secrets, redact_secrets, scan_secrets
from marquee.llm.url_rules import judge_urls
from marquee.llm.vector_search import MIN_REGIONS, REGION_ROWS, MultiIndex, nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _made_up_texts() -> list[str | None]:
    """Invented texts: originals, edited copies, shared passages, and odd ones."""
    rnd = random.Random(5)
    words = [f"{a}{b}" for a in "the of and ka lo mi".split() for b in ("", "ra", "tu", "ne", "so")]
    base = [" ".join(rnd.choices(words, k=rnd.randint(5, 150))) for _ in range(25)]
    texts = list(base)
    for text in base[:15]:
        changed = text.split()
        for _ in range(rnd.randint(0, 4)):
            changed[rnd.randrange(len(changed))] = rnd.choice(words)
        texts += [" ".join(changed), text.upper()]
    passage = " ".join(rnd.choices(words, k=30))
    texts += [f"{passage}\n{text}" for text in base[15:20]]
    return [*texts, None, "", " \t", "one", "one", "a b", "x " * 3000, "é漢😀 <|endoftext|> 's  \n\n b"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "c"][i % 4], len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_tokens_equal_the_tokenizers_library(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_and_decode(documents, path, keep_ids=True).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_equal_all_pairs(documents, texts, n, percent):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents, n, percent).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}


def test_repeated_passages_equal_a_scan_in_order(documents, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        removed = set()
        for k in range(len(w) - WINDOW + 1):
            window = tuple(w[k : k + WINDOW])
            if window in seen:
                removed.update(range(k, k + WINDOW))
            seen.add(window)
        want[i] = (len(w), len(removed), " ".join(x for k, x in enumerate(w) if k not in removed))
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(documents).collect()}
    assert got == want


def test_rows_delivered_twice_keep_their_passages(spark):
    # Made-up texts; the second document holds the passage of the first one after its own.
    own, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(1, own), (2, f"{other} {own}")]
    for partitions in (1, 4):
        data = spark.createDataFrame(rows * 2, "doc_id bigint, text string").repartition(partitions)
        got = sorted((r.doc_id, r.n_removed, r.kept) for r in remove_repeated_passages(data).collect())
        assert got == [(1, 0, own)] * 2 + [(2, 30, other)] * 2


def test_mix_meets_every_target(documents):
    rows = mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert sum(r.part > 0 for r in own) <= 1


def test_quality_counts(documents, texts):
    for r in judge_quality(documents).collect():
        w = WORD.findall(texts[r.doc_id] or "")
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        twice = {x for x in set(windows) if windows.count(x) > 1} if len(w) < 1000 else set(windows)
        covered = {k + d for k, x in enumerate(windows) if x in twice for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (r.base_failed and r.kept)


def test_languages_of_unseen_texts(spark):
    # Made-up sentences of common words.
    words = {"en": "the of and that with this from have", "de": "der die und nicht mit sich auch werden"}
    rnd = random.Random(3)
    rows = [(i, " ".join(rnd.choices(words[k].split(), k=12)), k) for i, k in enumerate(["en", "de"] * 40)]
    data = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    odd = spark.createDataFrame([(100, None, "en"), (101, "12 !", "de")], data.schema)
    got = predict_languages(data.filter("doc_id >= 40").union(odd), learn_languages(data.filter("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 100 else "und") and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in predict_languages(data, learn_languages(data.limit(0))).collect()} == {"und"}


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials; the long word and the checksum are none.
    key = hashlib.sha1(b"made up").hexdigest()
    rows = [(i, f'say token = "{key[i:]}{key[:i]}" now', None, "a", 0) for i in range(8)]
    rows += [(10 + i, f"the thereforeandthethatwiththis{'a' * i} word", None, "a", 0) for i in range(8)]
    rows += [(30, f"commit {key}", None, "a", 0), (31, None, None, None, None), (32, "", None, "a", 0)]
    data = spark.createDataFrame(rows, DOCUMENTS)
    found = scan_secrets(data)
    assert {r.doc_id for r in found.collect()} == set(range(8))
    clean = {r.doc_id: r.text for r in redact_secrets(data, found).collect()}
    assert clean[3] == 'say token = "[SECRET]" now'
    assert clean[31] is None and clean[10] == rows[8][1]


def test_named_secrets_of_any_length_and_characters(spark):
    # Made-up credentials among made-up tokens of another shape.
    key = hashlib.sha1(b"made up").hexdigest()
    secrets = {
        'password = "hunter2"': "hunter2",
        "api_key: 'a!b#c$d%e&f'": "a!b#c$d%e&f",
        "DB_PASSWD=S3c,r&t;x next": "S3c,r&t;x",
        '{"secret": "monkey"}': "monkey",
        "Authorization: Bearer ab12.cd": "ab12.cd",
        f'token = "{key}!{key}"': f"{key}!{key}",
        'auth = "two words 7351 !"': "two words 7351 !",
        "pwd = '$ecr(t'": "$ecr(t",
    }
    harmless = ["password = None", "token = read_token(path)", "author: Ann7 Lee", "secret = ${SECRET}", "secretary: B2"]
    texts = [f"é😀 {t} end" for t in (*secrets, *harmless)]
    texts += [f'say token = "{key[i:]}{key[:i]}" now' for i in range(40)]
    texts += [f"the thereforeandthethatwiththis{'a' * i} word" for i in range(40)]
    data = spark.createDataFrame([(i, t, None, "a", 0) for i, t in enumerate(texts)], DOCUMENTS)
    found = scan_secrets(data)
    got = {r.doc_id: texts[r.doc_id][r.start : r.start + r.length] for r in found.collect()}
    n = len(secrets)
    assert {i: s for i, s in got.items() if i < n + len(harmless)} == dict(enumerate(secrets.values()))
    clean = {r.doc_id: r.text for r in redact_secrets(data, found).collect()}
    assert [clean[i] for i in range(n)] == [texts[i].replace(s, "[SECRET]") for i, s in enumerate(secrets.values())]


def test_secrets_among_unseen_findings(spark):
    training = describe_examples(invented_findings(spark))
    rows = invented_findings(spark, rows=2_000, seed=99).collect()
    data = spark.createDataFrame([(i, r.text, r.source) for i, r in enumerate(rows)], "doc_id int, text string, source string")
    found = keep_secrets(find_candidates(data), training).collect()
    right = sum(rows[r.doc_id].text[r.start : r.start + r.length] == rows[r.doc_id].secret for r in found)
    assert right >= 0.95 * len(found)
    assert right >= 0.95 * sum(r.secret is not None for r in rows)


def test_overlapping_secrets_are_replaced_as_one(spark):
    data = spark.createDataFrame([(1, "ab cdef gh ij")], "doc_id bigint, text string")
    found = spark.createDataFrame([(1, 3, 7), (1, 5, 2), (1, 11, 2)], "doc_id bigint, start int, length int")
    assert redact_secrets(data, found).first().text == "ab [SECRET] [SECRET]"


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = {
        "http://a.Example.org/es/1?q": ("example.org/es/", "block"),
        "https://example.org/en": ("org/", "allow"),
        "http://myexample.org/es/": ("org/", "allow"),
        "http://x.com/de": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(urls)
    assert all((r.rule, r.verdict) == urls[r.url] for r in got)


@pytest.mark.parametrize("exact", [False, True])
def test_nearest_vectors_equal_brute_force(spark, exact):
    rnd = np.random.default_rng(1)
    vectors = rnd.normal(size=(400, 8))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [])]
    data = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(data, data.filter("vec_id % 50 = 0"), 5, exact=exact).orderBy("query_id", "rank").collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 400, 50):
        scores = (units @ units[q]).round(12)
        scores[q] = -2
        want = np.lexsort([np.arange(400), -scores])[:5]
        assert [r.vec_id for r in got if r.query_id == q] == want.tolist()
    assert len(got) == 40


def test_nearest_vectors_without_comparing_all(spark):
    # Invented vectors without clusters, the hardest case.
    vectors = np.random.default_rng(4).normal(size=(12_000, 32))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = MultiIndex(units, len(units))
    left, right = index.distances(units)
    np.add.at(index.sizes, (left.argmin(axis=1), right.argmin(axis=1)), 1)
    visited = [index.sizes.ravel()[index.cells(left[q], right[q], None)].sum() for q in range(0, 12_000, 300)]
    assert max(visited) < 0.8 * len(units)
    data = spark.createDataFrame(enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>")
    queries = data.filter("vec_id % 300 = 0")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(data, queries, 5).collect()}
    scores = units[::300] @ units.T
    scores[np.arange(40), np.arange(0, 12_000, 300)] = -2
    true = {(300 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(found) == len(true) == 200 and len(found & true) >= 180
    assert nearest_vectors(data.limit(0), queries).count() == 0


def test_regions_of_a_search_stay_few_and_even():
    # Invented vectors; one cell holds nearly all entries.
    index = MultiIndex(np.random.default_rng(6).normal(size=(500, 8)), 50_000)
    index.sizes[:] = 10
    index.sizes[3, 4] = 50_000
    n, first, last = index.regions()
    hot = 3 * index.sizes.shape[1] + 4
    assert n == MIN_REGIONS
    assert first[0] == 0 and last[-1] == index.sizes.size - 1 and (first[1:] - last[:-1] <= 1).all()
    assert ((first <= hot) & (hot <= last)).sum() >= n - 2
    index.sizes *= 100
    assert index.regions()[0] == -(-index.sizes.sum() // REGION_ROWS)


def test_main_text(spark):
    # Made-up page.
    page = (
        "<title>T</title><nav><a href='/'>Home</a></nav><div class='ad'>Buy the best of it.</div><article><h1>Head</h1>"
        "<p>One &amp; two<br>three.<p>Four <b>five</b></article><div id='comments'>The first of them</div><footer>x</footer>"
    )
    assert main_text(page) == "Head\n\nOne & two three.\n\nFour five"
    pages = spark.createDataFrame([(1, None, None), (2, "u", page)], "page_id bigint, url string, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()][0] == ("", 0)


def test_main_text_of_common_page_shapes(spark):
    # Made-up pages.
    text = "It was one of the days that all of them had been waiting for, and the sun was out."
    assert main_text(f"<article><p class='ad'>Buy now<p>{text}</article>") == text
    assert main_text(f"<article><ul><li class='promo'>Buy now<li>{text}</ul></article>") == text
    assert main_text(f"<body><form action='/'><div><h1>Head</h1><p>{text}</p></div></form>") == f"Head\n\n{text}"
    assert main_text(f"<div class='site-header'>The best of all sites</div><article><p>{text}</p></article>") == text
    long = f"{text} " * 20_000
    assert main_text(f"<article><p>{long}<form>Your name</form></article>") == long.strip()
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extract_main_text(none).count() == 0


def test_number_signs_are_no_letters(spark):
    data = spark.createDataFrame([("the of and", "en"), ("der die das", "de")], "text string, lang string")
    odd = spark.createDataFrame([("²",), ("Ⅷ",), ("①②③ ½",), ("the ²",)], "text string")
    got = {r.text: r.lang_pred for r in predict_languages(odd, learn_languages(data)).collect()}
    assert got == {"²": "und", "Ⅷ": "und", "①②③ ½": "und", "the ²": "en"}


def test_main_text_in_a_language_without_known_words():
    # Made-up page of plain elements, in Polish.
    long = "Wczoraj wieczorem nad jeziorem zebrali się mieszkańcy kilku wiosek, żeby wspólnie obejrzeć zaćmienie. " * 3
    medium = "Następne takie zjawisko będzie można zobaczyć dopiero za dwadzieścia siedem lat."
    menu = "<div><a href='/'>Strona główna</a> <a href='/k'>Kontakt</a></div>"
    page = f"{menu}<div><p>{long}</p><p>Krótko.</p><p>{medium}</p></div><footer>{long}</footer>"
    assert main_text(page) == f"{long.strip()}\n\nKrótko.\n\n{medium}"
    # Beside an English text, a list of names is none.
    english = "It was one of the days that all of them had been waiting for, and the sun was out. " * 5
    assert main_text(f"<div><p>{english}</p><p>{'Alpha Beta Gamma ' * 14}</p></div>") == english.strip()


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        encode_and_decode(none, path), link_similar(none), remove_repeated_passages(none), mix_sources(none),
        judge_quality(none), scan_secrets(none),
    ):
        assert result.count() == 0
