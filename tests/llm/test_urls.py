import random

import pytest

from tessera.llm import urls
from tessera.llm.urls import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/ads/", "block"), ("com", "/news/", "allow")]


@pytest.fixture
def judged(spark):
    def run(urls, rules=RULES):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
        rows = judge_urls(pages, rules).orderBy("page_id").collect()
        assert len(rows) == len(urls)
        return rows
    return run


def test_hosts_paths_and_rules(judged):
    cases = {
        "http://A.Example.ORG/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://org": ("org", "", None, "allow"),
        "http://É.com/News/": ("É.com", "/News/", None, "allow"),
        "a://b/c://d": ("b", "/c://d", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged(list(cases))] == list(cases.values())


def test_learns_from_labelled_siblings(judged):
    # all labelled paths of one host are blocked, those of the other are allowed
    urls = [f"http://spam.com/ads/{i}" for i in range(40)] + [f"http://good.com/news/{i}" for i in range(40)]
    rows = judged([*urls, "http://spam.com/other/7", "http://good.com/other/7"])
    assert [r.verdict for r in rows[-2:]] == ["block", "allow"]


def test_free_segments_share_a_template(judged):
    # made-up user names: each occurs once, so none has labels of its own
    names = [f"user{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = judged([f"http://h.net/{n}/pics" for n in names], [("h.net", f"/{n}/", "block") for n in names[:150]])
    assert {r.verdict for r in rows} == {"block"} and len({r.blocked_share for r in rows}) == 1


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert judge_urls(pages, RULES).count() == 0


def plain_shares(counts):
    """Share of blocked URLs per (host, path), walking down the tree; ``counts`` has (labelled, blocked)."""
    def total(fits):
        found = [n for key, n in counts.items() if fits(*key)]
        return sum(n[0] for n in found), sum(n[1] for n in found)

    labelled, blocked = total(lambda host, path: True)
    every, out = blocked / labelled if labelled else 0.0, {}
    for own, whole in counts:
        share = every
        for depth in range(len(whole) + 1):
            for everywhere in ([True, False] if depth else [False]):
                labelled, blocked = total(lambda host, path: path[:depth] == whole[:depth] and len(path) >= depth
                                          and (everywhere or host == own))
                chance = ((share * (1 - share) + 0.01) / labelled) ** 0.5 if labelled else 0
                if labelled and abs(blocked / labelled - share) > urls.DIFFERENT * chance:
                    share = (blocked + urls.PRIOR * share) / (labelled + urls.PRIOR)
        out[own, whole] = share
    return out


def test_purity_equals_a_plain_walk(spark):
    rng = random.Random(8)
    counts = {}
    for host in "abcdefgh":
        for path in [("ads",), ("ads", "*"), ("news",), ("news", "*"), (), ("shop", "x", "*")]:
            labelled = rng.choice([0, 0, 3, 40])
            counts[host, path] = labelled, labelled if path[:1] == ("ads",) and host != "a" else rng.randrange(labelled + 1) // 3
    rows = [([host, *path], *n) for (host, path), n in counts.items()]
    found = urls.template_purity(spark.createDataFrame(rows, "template array<string>, labelled long, blocked long"))
    got = {(r.template[0], tuple(r.template[1:])): r.purity for r in found.collect()}
    assert got == pytest.approx(plain_shares(counts))


def test_what_is_known_of_a_path_counts_on_other_hosts(spark):
    pages = [(k, f"http://{host}/{part}/{k}") for k, (host, part) in enumerate(
        (host, part) for host in ("a.org", "b.org", "c.net") for part in ("ads", "news") for _ in range(20))]
    rules = [("org", "/ads/", "block"), ("org", "/news/", "allow")]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules)
    assert {(r.host, r.path.split("/")[1], r.verdict) for r in found.filter("rule is null").collect()} == {
        ("c.net", "ads", "block"), ("c.net", "news", "allow")}
