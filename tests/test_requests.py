"""Web server lines and visits over small, made-up logs."""

import datetime as dt

from quarry.plans.requests import access_log_parsed, parse_lines, typed_requests, unreadable_lines, visits

GOOD = '10.0.0.1 - - [{}] "GET /a?b=c HTTP/1.1" 200 512'
READABLE = [
    GOOD.format("29/Feb/2024:23:59:59 +0000"),
    'é - "x" [01/Jan/2025:00:30:00 +0130] "GET/ HTTP/" 404 -',
    GOOD.format("01/Dec/2025:00:00:00 -0000") + ' "ref" "agent\nmore"',
    GOOD.format("01/Jan/2025:00:00:00 +0000") + " ",
]
UNREADABLE = [
    "", " ", GOOD.format("30/Feb/2024:00:00:00 +0000"), GOOD.format("01/Jan/2025:24:00:00 +0000"), GOOD.format("01/jan/2025:00:00:00 +0000"),
    GOOD.format("01/Jan/2025:00:00:00 +0000") + "x", GOOD.format("1/Jan/2025:00:00:00 +0000"), " " + READABLE[0], READABLE[0][:-4],
    READABLE[0].replace("GET", "get"), READABLE[0].replace("512", "1" * 19), READABLE[0].replace(" - - ", " - "), READABLE[0] + "\n",
    READABLE[0].replace("/a", "a"), READABLE[0].replace("GET ", "GET  "), "2025 01 01 00:00:00 +00:00 GET 200 1 a /",
]


def test_every_line_is_a_request_or_set_aside(spark):
    log = spark.createDataFrame([(line, "f") for line in READABLE + UNREADABLE + READABLE[:1]], "line string, log_file string")
    got = sorted(map(tuple, typed_requests(log).collect()), key=str)
    first = ("f", "10.0.0.1", dt.datetime(2024, 2, 29, 23, 59, 59), "GET", "/a?b=c", 200, 512)
    assert got.count(first) == 2 and len(got) == 5
    assert ("f", "é", dt.datetime(2024, 12, 31, 23, 0), "GET", "/", 404, None) in got
    assert sorted(r.line for r in unreadable_lines(log).collect()) == sorted(UNREADABLE)
    assert parse_lines(log).count() == log.count()


def test_quarantine_holds_the_other_lines(spark, scratch):
    log = spark.createDataFrame([(line, "f") for line in READABLE + UNREADABLE], "line string, log_file string")
    log.write.parquet(f"{scratch}/access_log.parquet")
    found = access_log_parsed(spark, scratch, f"{scratch}/bad").count()
    assert found == len(READABLE) and spark.read.parquet(f"{scratch}/bad").count() == len(UNREADABLE)


def test_visits_end_after_more_than_the_gap(spark):
    start = dt.datetime(2025, 1, 1, 23, 50)
    seconds = {"a": [0, 0, 1800, 3601, 5401, 7202], "b": [10], None: [5]}
    rows = [(c, start + dt.timedelta(seconds=s), 400 + s % 2 * -1, None if s else 7) for c, times in seconds.items() for s in times]
    got = visits(spark.createDataFrame(rows[::-1], "client string, requested_at timestamp, status int, bytes bigint")).collect()

    def at(s):
        return start + dt.timedelta(seconds=s)

    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", at(0), at(1800), 3, 3, 14), ("a", at(3601), at(5401), 2, 0, 0), ("a", at(7202), at(7202), 1, 1, 0),
        ("b", at(10), at(10), 1, 1, 0), (None, at(5), at(5), 1, 0, 0)], key=str)
