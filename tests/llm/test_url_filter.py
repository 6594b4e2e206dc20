"""Mined address rules against enumeration, and long addresses."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from fuelcast.llm import url_filter


def plain_rules(rows, least, confidence):
    """Every rule by counting all combinations of parts."""
    pages = {part: frozenset(i for i, (parts, _) in enumerate(rows) if part in parts) for parts, _ in rows for part in parts}
    blocked = {i for i, (_, rule) in enumerate(rows) if rule}

    def count(combination):
        own = frozenset.intersection(*(pages[p] for p in combination))
        most = max(Counter(rows[i][1] for i in own & blocked).values(), default=0)
        return len(own & blocked) >= least and len(own & blocked) >= confidence * len(own), most < confidence * len(own)

    combinations = {c for parts, _ in rows for n in range(1, len(parts) + 1) for c in itertools.combinations(sorted(parts), n)}
    decisive = {c[0] for c in combinations if len(c) == 1 and count(c)[0]}
    return {frozenset(c) for c in combinations if all(count(c)) and (len(c) == 1 or not decisive & set(c))
            and len({pages[p] for p in c}) == len(c)}


def test_mined_rules_equal_enumeration(spark):
    pick = random.Random(6)
    rows = []
    for _ in range(400):
        parts = sorted({pick.choice("abcdefg") for _ in range(5)})
        parts += ["twin"] * ("a" in parts)
        bad = {"a", "b"} <= set(parts) or {"c", "d", "e"} <= set(parts) or "g" in parts
        rows.append((parts, pick.choice("xyz") if bad and pick.random() < 0.97 else None))
    found = url_filter.mine_rules(spark.createDataFrame(rows, "parts array<string>, blocked_by string"), 0.02, 0.9, 5).collect()
    mined = {frozenset(c) for r in found for c in itertools.product(*r.needs)}
    assert mined == plain_rules(rows, 8, 0.9) and frozenset("g") in mined and frozenset("ab") in mined


def test_long_addresses(spark):
    deep = "http://b.net/es/" + "/".join(f"level{k}x" for k in range(200))
    rows = [deep] + [f"http://s{i % 5}.net/{'es' if i % 2 else 'en'}/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    assert url_filter.judge_pages(pages).where("rule = 'net/es/'").count() == 26
    # The same long path on many pages, some blocked and some not.
    rows = [deep.replace("/es/", "/es/" if i % 3 else "/en/") if i % 20 == 0 else f"http://a.net/en/{i}" for i in range(2000)]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(rows)], "page_id long, url string, parts string")
    assert url_filter.judge_pages(pages).count() == 2000
