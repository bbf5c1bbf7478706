"""Following next links through exchangeable transports, on answers made up for the tests."""

import json
from wardflow.sources.crawler import Fetching, follow, paged_api


def page(next_url=None, entries=1):
    links = [{"relation": "self", "url": "x"}] + ([{"relation": "next", "url": next_url}] if next_url else [])
    return 200, json.dumps({"entry": [{"resource": {"id": "a"}}] * entries, "link": links})


class Api:
    """Answers by URL; a list is answered one after the other, an exception is raised."""

    def __init__(self, pages):
        self.pages = {url: list(a) if isinstance(a, list) else a for url, a in pages.items()}

    def __call__(self, url):
        answer = self.pages[url]
        if isinstance(answer, list):
            answer = answer.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer


def test_failed_requests_are_tried_again():
    api = Api({"1": [(503, "<html>"), ConnectionError("gone"), page("2")], "2": page("3", entries=0)})
    walk = [(p, outcome, attempts) for p, _, outcome, attempts, _ in follow("1", Fetching(api, wait_seconds=0))]
    assert walk == [(1, "accepted", 3), (2, "empty", 1)]
    assert len(list(follow("1", Fetching(lambda url: page("1"), wait_seconds=0)))) == 50


def test_a_data_source_reads_each_chain_on_its_own(spark):
    api = Api({"p1": page("p2"), "p2": page(), "e1": page("e2"), "e2": ConnectionError("gone")})
    spark.dataSource.register(paged_api({"Patient": "p1", "Encounter": "e1"}, Fetching(api, wait_seconds=0)))
    pages = spark.read.format("paged_api").load()
    assert pages.rdd.getNumPartitions() == 2
    assert sorted((r.search, r.page, r.outcome, r.attempts) for r in pages.collect()) == [
        ("Encounter", 1, "accepted", 1), ("Encounter", 2, "failed", 3),
        ("Patient", 1, "accepted", 1), ("Patient", 2, "accepted", 1)]
    assert json.loads(pages.where("search = 'Patient'").first().body)["entry"]
