"""Moves between pages on made-up log lines."""

from larkspur.plans.access_logs import host_visits, site_navigation


def line(host, time, page, zone="+0000"):
    return (f'{host} - - [01/Jul/2020:{time} {zone}] "GET {page} HTTP/1.0" 200 5',)


def test_moves_stay_within_visits(spark):
    rows = [
        line("h", "10:29:59", "/a"), line("h", "10:30:00", "/b?x=%20"), line("h", "10:30:00", "/a"), line("h", "11:00:00", "/a"),
        line("h", "11:30:01", "/b?x=%20"), line("h", "12:31:00", "/a", "+0100"),
        line("g", "10:30:00", "/a"), line("g", "10:31:00", "/a"), line("g", "10:32:00", "/a"), ("no request",), (None,),
    ]
    logs = spark.createDataFrame(rows, "line string")
    found = {(r.from_page, r.to_page): (r.moves, r.visits, round(r.share, 6)) for r in site_navigation(logs).collect()}
    assert found == {("/a", "/a"): (3, 2, 0.75), ("/a", "/b?x=%20"): (1, 1, 0.25), ("/b?x=%20", "/a"): (2, 2, 1.0)}
    visits = host_visits(logs).collect()
    assert sum(r.requests for r in visits) - len(visits) == sum(moves for moves, _, _ in found.values())
    assert site_navigation(logs.limit(0)).count() == 0
