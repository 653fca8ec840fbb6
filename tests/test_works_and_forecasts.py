"""Current works, vote forecasts and similar movies against plain versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from marquee.operators.cleaning import clean_catalog
from marquee.operators.similar import WEIGHTS, similar_movies
from marquee.plans import catalog, learning, loads
from tests.fixtures import RAW_SCHEMA, listing, raw_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecasts_halve_the_error_of_the_last_count(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    last, later = {}, {}
    for r in loads.load_vote_snapshots(spark, data_dir).collect():
        if r.votes is not None:
            work = (r.title, r.year_text, r.certificate)
            if str(r.captured_at) < "2024-10-01":
                last[work] = max(last.get(work, (r.captured_at, -1, 0)), (r.captured_at, r.snapshot_id, r.votes))
            else:
                later[r.snapshot_id] = (work, r.votes)
    later = {i: x for i, x in later.items() if x[0] in last}
    got = {r.snapshot_id: r for r in learning.forecast_votes(spark, data_dir).collect()}
    assert {i: r.votes for i, r in got.items()} == {i: votes for i, (_, votes) in later.items()}
    assert all(r.predicted_votes >= 0 for r in got.values())

    def error(predicted):
        return sum(abs(math.log1p(predicted(i)) - math.log1p(v)) for i, (_, v) in later.items()) / len(later)

    assert error(lambda i: got[i].predicted_votes) <= 0.5 * error(lambda i: last[later[i][0]][2])


def test_similar_movies_equal_all_pairs(spark):
    # Made-up movies.
    names = ["Ann Lee", "Bo Diaz", "Cy Ng", "Di Fox", "Ed Orr", "Flo May", "Gus Kim"]
    words = "a dragon robot hunts the puppy across haunted seas with murder and prophecy".split()
    rows = []
    for i in range(40):
        stars = str([names[i % 7], names[(i * i) % 7]]) if i % 9 else None
        text = " ".join(words[(i * k) % 13] for k in range(1, 5)) if i % 5 else None
        genre = ["Drama", "Drama, Action", "Comedy", None][i % 4]
        rows.append(listing(i, f"M{i}", stars=stars, description=text, genre=genre, votes=str(i * 7 % 50)))
    clean = clean_catalog(spark.createDataFrame(raw_rows(rows), RAW_SCHEMA))
    most = 15
    sets = {}
    for r in clean.collect():
        cast = set(re.findall(r"'([^']+)'", r.stars or ""))
        told = set((r.description or "").split()) - {"a", "the", "with", "and"}
        sets[r.row_id] = {"cast": cast, "description": told, "genres": set(re.split(r",\s*", r.genre)), "votes": r.votes}
    weight = {}
    for field in ("cast", "description"):
        k = Counter(x for s in sets.values() for x in s[field])
        weight[field] = {x: math.log1p(1000 / c) for x, c in k.items() if 2 <= c <= most}

    def cosine(a, b, field):
        w = weight[field]
        norms = [math.sqrt(sum(w.get(x, 0) ** 2 for x in sets[i][field])) for i in (a, b)]
        return sum(w.get(x, 0) ** 2 for x in sets[a][field] & sets[b][field]) / (norms[0] * norms[1] or 1)

    popular = {
        g: sorted((i for i in sets if g in sets[i]["genres"]), key=lambda i: (-sets[i]["votes"], i))[:6]
        for s in sets.values() for g in s["genres"]
    }
    want = {}
    for a in sets:
        scored = []
        for b in sets:
            like = {f: cosine(a, b, f) for f in ("cast", "description")}
            ga, gb = sets[a]["genres"], sets[b]["genres"]
            if a != b and (any(like.values()) or any(b in popular[g] for g in ga)):
                like["genres"] = len(ga & gb) / len(ga | gb)
                scored.append((-round(sum(WEIGHTS[f] * like[f] for f in like), 9), b))
        want[a] = sorted(scored)[:5]
    got = defaultdict(list)
    for r in sorted(similar_movies(clean, most_movies=most).collect(), key=lambda r: (r.row_id, r.rank)):
        got[r.row_id].append((-r.score, r.similar_row_id))
    assert set(got) == set(want) and all(len(x) == 5 for x in got.values())
    for i in want:
        assert [b for _, b in got[i]] == [b for _, b in want[i]]
        assert [score for score, _ in got[i]] == pytest.approx([score for score, _ in want[i]])
