"""Trending words and message sizes against plain Python over whole tables."""

import math
from collections import Counter, defaultdict

import brute
import pytest
from envelope import log

from topiclake.plans import words


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_trending_words(spark, data_dir, table):
    daily = defaultdict(Counter)
    for r in brute.one_per_position(brute.rows(f"{data_dir}/{table}/text_records.parquet")):
        daily[r["timestamp"].date()].update(t for t in brute.default_tokens(brute.text(r["value"])) if t)
    before, expected = Counter(), {}
    for day in sorted(daily):
        all_a, all_b, scored = daily[day].total(), before.total(), []
        for word, a in daily[day].items():
            b = before[word]
            if all_b and a * all_b > b * all_a:
                p = (a + b) / (all_a + all_b)
                score = 2 * (a * math.log(a / (all_a * p)) + (b * math.log(b / (all_b * p)) if b else 0))
                scored.append((-round(score, 9), word, a, b))
        expected.update({(day, n): x for n, x in enumerate(sorted(scored)[:100], 1)})
        before += daily[day]
    found = {(r.day, r.rank): (-round(r.score, 9), r.word, r.occurrences, r.earlier) for r in words.trending_words(spark, data_dir + "/" + table).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(found[k][1:] == v[1:] and math.isclose(found[k][0], v[0], rel_tol=1e-6) for k, v in expected.items())
