"""Shared lines, spelling variants and conversation prefixes against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm.conversation_trie import build_prefix_tree, medians_first
from marquee.llm.line_runs import LineRuns, drop_shared_lines
from marquee.llm.spelling import group_spellings, signatures

DOCUMENTS = "doc_id bigint, text string"
TURNS = "conv_id bigint, turn bigint, role string, text string"
BLANKS = " \t\n\x0b\f\r"


def _drop_by_hand(texts, min_length=20, min_documents=3):
    holders = defaultdict(set)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))

    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < min_length or len(holders[key(x)]) < min_documents or i == max(holders[key(x)])
        ]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_equal_brute_force(spark):
    # Made-up lines: one in a third of all documents, others in a few, with other blanks and cases.
    rnd = random.Random(2)
    lines = [f"Line number {i} of a made-up É text" for i in range(60)] + ["short", "", " \t", "20 characters long !!"]
    texts = {}
    for i in range(300):
        chosen = rnd.choices(lines, k=rnd.randint(0, 6)) + ["All rights reserved by no one at all"] * (i % 3 == 0) * 2
        texts[i] = "\n".join(rnd.choice([x, x.upper(), f" {x}\r", f"{x}é"]) for x in chosen)
    texts |= {300: None, 301: "", 302: "\n\n", 303: "\n".join(lines * 500)}
    rows = [(i, t, "old") for i, t in texts.items()]
    data = spark.createDataFrame(rows, DOCUMENTS + ", key string").repartition(5)
    got = drop_shared_lines(data).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _drop_by_hand(texts)
    digests = {r.doc_id: r.kept_sha256 for r in drop_shared_lines(data, digest=True).collect()}
    assert all(digests[r.doc_id] == hashlib.sha256(r.kept.encode()).hexdigest() for r in got)


def test_lines_of_repeated_and_nameless_rows(spark):
    # Made-up texts. Two documents and a repeated row don't make three documents.
    line, other = "a line of twenty letters", "another line of that kind"
    rows = [(1, line), (1, line), (2, line), (None, line), (5, other), (6, other), (7, other), (7, other)]
    got = drop_shared_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r.doc_id, r.n_dropped) for r in got) == Counter({(1, 0): 2, (2, 0): 1, (None, 0): 1, (5, 1): 1, (6, 1): 1, (7, 0): 2})


def test_runs_leave_no_tables_behind(spark):
    before = {t.name for t in spark.catalog.listTables()}
    assert drop_shared_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert {t.name for t in spark.catalog.listTables()} == before


def test_a_run_has_one_file_for_each_shuffle_partition_at_most(spark, scratch):
    rows = spark.range(3000).selectExpr("id AS doc_id", "unhex(hex(id % 1000)) AS key").repartition(40)
    runs = LineRuns(spark, scratch, min_documents=3)
    for batch in range(3):
        runs.add(rows.filter(f"doc_id % 3 = {batch}"))
        files = spark.table(runs.levels[-1][-1]).inputFiles()
        assert 0 < len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [(r.n, r.last % 1000) for r in runs.frequent().orderBy("last").collect()] == [(3, i) for i in range(1000)]
    runs.close()


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


def _made_up_words(rnd, n):
    words = {"".join(rnd.choices("abné", k=rnd.randint(7, 9))) for _ in range(n)}
    return sorted(words | {"x" * 3000, "x" * 3001, "x" * 2999 + "y"})


def test_near_words_share_a_signature():
    words = _made_up_words(random.Random(4), 300)
    found = {role: set() for role in ("replace", "shorter", "longer")}
    for number, (role, values) in enumerate(signatures(words)):
        found[role] |= {(int(v), w) for v, w in zip(values, words)}
    of = {role: defaultdict(set) for role in found}
    for role, pairs in found.items():
        for value, word in pairs:
            of[role][word].add(value)
    for a in words:
        for b in words:
            if len(a) <= len(b) and _one_edit(a, b):
                roles = ("replace", "replace") if len(a) == len(b) else ("shorter", "longer")
                assert of[roles[0]][a] & of[roles[1]][b], (a, b)


def test_spellings_equal_all_pairs(spark):
    rnd = random.Random(6)
    counts = {w: rnd.choice([1, 2, 3, 20, 30, 250, 2600]) for w in _made_up_words(rnd, 250)}
    counts |= {"chainword": 2, "chainwordx": 25, "chainwordxx": 300}
    runs = [w if rnd.random() < 0.5 else w.upper().replace("É", "é") for w, c in counts.items() for _ in range(c)]
    rnd.shuffle(runs)
    texts = [" ".join(runs[i : i + 500]) for i in range(0, len(runs), 500)] + [None, "", "short 1234567 wörds"]
    n = {w: c for w, c in counts.items() if c >= 2}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    data = spark.createDataFrame([(t, "old") for t in texts], "text string, word string").repartition(3)
    got = {r.word: r for r in group_spellings(data).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == {
        w: (form[w], n[w], len(near[w]), n.get(form[w])) for w in n
    }
    for w, r in got.items():
        while form[w]:
            w = form[w]
        assert r.root == w
    assert any(r.form and r.root != r.form for r in got.values())
    assert group_spellings(data.limit(0)).count() == 0


def test_medians_come_first():
    assert list(medians_first(7)) == [3, 1, 5, 0, 2, 4, 6]


def _tree_by_hand(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    kids, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not kids[node]
            saved[node[:d]] += (len(convs) - 1) * len((node[-1][1] or "").split()) if node else 0
    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), kids[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in convs if conversations[c] == node).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 1 << 18])
def test_prefix_tree_equals_brute_force(spark, shard_turns):
    # Made-up chat turns; a third of the conversations are equal, some are long, some begin others.
    rnd = random.Random(8)
    turns = [(role, " ".join(["word"] * n)) for role in ("user", "assistant") for n in range(4)]
    conversations = {i: tuple(rnd.choices(turns, k=rnd.randint(0, 5))) for i in range(120)}
    conversations |= {i: tuple(turns[:4]) for i in range(200, 260)} | {300: tuple(turns * 20), 301: tuple(turns * 20)[:90]}
    rows = [(c, d, role, text or None) for c, t in conversations.items() for d, (role, text) in enumerate(t)]
    rows += [(None, 1, "user", "nobody's")]
    data = spark.createDataFrame(rows, TURNS).repartition(4)
    all_ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    got = build_prefix_tree(data, all_ids, shard_turns).collect()
    want = _tree_by_hand(conversations)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_prefix_tree_of_odd_rows(spark):
    # Made-up chat turns: a missing number comes first, null and empty texts are the same.
    rows = [(1, 2, "b", "two words"), (1, None, "a", None), (2, 0, "a", ""), (2, 1, "b", "two words")]
    got = build_prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got) == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 2, 2)]
    assert build_prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
