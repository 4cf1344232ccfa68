"""Captures judged by dated list entries, against a plain loop over all entries."""

import datetime as dt
import random

from panelforge.llm.url_lists import filter_urls

DAY = dt.date(2024, 1, 1)


def plain_verdict(host, day, entries):
    last = {}
    for name, domain, action, on in sorted((e for e in entries if None not in e[1:]), key=lambda e: (e[3], e[2])):
        if on <= day:
            last[name, domain.lower().strip(". ")] = (action, on)
    hits = [(-len(d), n, d, on) for (n, d), (action, on) in last.items()
            if action == "add" and (host == d or host.endswith("." + d))]
    return min(hits, default=None)


def test_matches_a_plain_loop(spark):
    rng = random.Random(6)
    domains = ["a.example", "b.a.example", "Example", "other.test", "x.other.test."]
    entries = [(rng.choice(["spam", "ads"]), rng.choice(domains), rng.choice(["add", "remove"]),
                DAY + dt.timedelta(rng.randrange(60))) for _ in range(60)]
    # On one day, removal wins over addition, whatever else the day's entries say.
    removed = {(n, d.lower().strip("."), on) for n, d, a, on in entries if a == "remove"}
    plain = [e for e in entries if e[2] == "remove" or (e[0], e[1].lower().strip("."), e[3]) not in removed]
    hosts = ["a.example", "c.b.a.example", "xa.example", "x.other.test", "other.test"]
    captures = [(i, f"https://user@{rng.choice(hosts).upper()}:80/p?q=//z", dt.datetime(2024, 1, 1) +
                 dt.timedelta(hours=rng.randrange(60 * 24)), "h") for i in range(300)]
    captures += [(300, None, dt.datetime(2024, 2, 1), "h"), (301, "a.example", dt.datetime(2024, 2, 1), "h"),
                 (302, "http://a.example", None, "h")]
    df = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, host string")
    listed = spark.createDataFrame([*entries, (None, None, "add", DAY), ("ads", "a.example", None, DAY)],
                                   "list string, domain string, action string, listed_on date")
    rows = filter_urls(df, listed).collect()
    assert len(rows) == len(captures)
    asked = {i: url.split("@")[1].split(":")[0].lower() for i, url, _, _ in captures[:300]}
    for r in rows:
        assert r.host == asked.get(r.page_id, "a.example" if r.page_id == 302 else "")
        want = plain_verdict(r.host, r.fetched_on, plain) if r.host and r.fetched_on else None
        got = (-len(r.matched_domain), r.matched_list, r.matched_domain, r.listed_on) if r.blocked else None
        assert got == want, r
    assert any(r.blocked for r in rows) and not all(r.blocked for r in rows)
    assert filter_urls(df.limit(0), listed).collect() == []
    assert filter_urls(df, listed.limit(0)).where("blocked").collect() == []
