"""The trees judge hosts that no rule names by how their urls look."""

from __future__ import annotations

import random

from amicus.llm.url_filter import judge_urls


def made_up_url(rng, host, spam):
    if spam:  # invented links with tracking numbers
        return f"http://{host}/{rng.randrange(10**9)}/{rng.randrange(10**9)}?id={rng.randrange(10**6)}&ref={rng.randrange(10**6)}"
    return f"http://{host}/{rng.choice(['news', 'guide', 'about'])}/{rng.choice(['river', 'garden', 'winter'])}-{rng.choice('abcdef')}"


def test_held_out_hosts_are_judged_by_their_urls(spark):
    rng = random.Random(5)
    rules = {"good.net/": "allow", "bad.net/": "block", "fine.org/": "allow", "poor.org/": "block"}
    truth, rows = {}, []
    for i in range(600):
        spam = rng.random() < 0.4
        known = i % 3 > 0
        host = rng.choice(["bad.net", "poor.org"] if spam else ["good.net", "fine.org"]) if known else rng.choice(["a.net", "b.org", "c.info"])
        rows.append((i, made_up_url(rng, host, spam)))
        if not known:
            truth[i] = "block" if spam else "allow"
    judged = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert len(judged) == len(rows)
    right = sum(judged[i].verdict == v for i, v in truth.items()) / len(truth)
    commoner = max(list(truth.values()).count(v) for v in ("allow", "block")) / len(truth)
    assert right > 0.95 > commoner
