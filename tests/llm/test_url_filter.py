"""Rules against a plain Python reading, and templates on hosts built to show each step."""

import random
import re
from collections import defaultdict

from cohortlens.llm.url_filter import RULES, judge_urls

SCHEMA = "page_id long, url string, template string"


def by_rule(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules(spark):
    urls = ["http://A.Example.com/en/1?x#y", "https://www.EXAMPLE.com/en/", "http://example.com/EN/", "http://com/", "http://com",
            "x://net/es/a", "x://a.net/fr/", "http://notexample.com/en/1", "http://Éa.net/fr/é?/es/", "no scheme.com/", "", None,
            "http://a.org/redirect?to=http://b.com/", "://a.net?/fr/", "http://www.www.example.com/en/x" + "y" * 100_000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[0]])], SCHEMA)
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(urls) + 1
    for i, url in enumerate(urls):
        host, path, rule, verdict = by_rule(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or found[i].verdict) and found[i].verdict in ("allow", "block")


def test_templates_learn_from_judged_pages(spark):
    rules = (("shop.test", "/spam/a", "block"), ("shop.test", "/spam/b", "block"), ("shop.test", "/news/a", "allow"))
    names = [a + b for a in "abcdefghij" for b in "klmnop"]
    urls = [f"http://shop.test/{part}/{name}/{i}.html" for part in ("spam", "news") for i, name in enumerate(names)]
    urls += ["http://shop.test/about", "http://other.test/spam/x/1.html"]
    found = {r.path: r for r in judge_urls(spark.createDataFrame([(1, u, "") for u in urls], SCHEMA), rules).collect()
             if r.host == "shop.test"}
    assert found["/spam/ak/0.html"].template == "/spam/*/*.html" and found["/about"].template == "/about"
    assert {r.verdict for p, r in found.items() if p.startswith("/spam/")} == {"block"}
    assert {r.verdict for p, r in found.items() if not p.startswith("/spam/")} == {"allow"}
    assert found["/spam/jp/59.html"].rule is None


def test_alike_branches_share_their_evidence(spark):
    rules = (("a.test", "/x", "block"), ("a.test", "/y", "block"), ("a.test", "/z", "allow"))
    urls = [f"http://a.test/{branch}{i % 3}/{i}" for branch in "xy" for i in range(9)] + [f"http://a.test/zed/{i}" for i in range(30)]
    urls += [f"http://a.test/{b}/{i}" for b in ("xa", "ya") for i in range(8)]
    shares = {r.path.split("/")[1]: (r.template, r.blocked_share) for r in judge_urls(
        spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], SCHEMA), rules).collect()}
    assert shares["zed"][1] < 0.2 < 0.6 < shares["xa"][1] == shares["ya"][1]


def by_tree(pages, rules):
    """Blocked share of every page, from lists of pages below each node. ``pages``: host and path."""
    def judged(host, path):
        return next((v == "block" for h, p, v in rules if h == host and path.startswith(p)), None)

    def share(members, above):
        known = [j for j in (judged(*m) for m in members) if j is not None]
        return (sum(known) + 5 * (above + 0.5) / 2) / (len(known) + 5)

    def cut(path):
        return [re.sub("^[^.]*[0-9][^.]*", "*", s) for s in path.split("/")]

    below = defaultdict(list)
    for host, path in pages:
        for depth, segment in enumerate(cut(path)):
            below[host, *cut(path)[:depth]].append(segment)

    def template(host, path):
        parents = [below[host, *cut(path)[:depth]] for depth in range(len(cut(path)))]
        return host, *("*" if len({*p}) >= 20 and len(p) < 3 * len({*p}) else s for p, s in zip(parents, cut(path)))

    def family(host, path):
        found = template(host, path)
        last = max((i for i, s in enumerate(found) if i and s and s[0] != "*"), default=None)
        return tuple("*" if i == last else s for i, s in enumerate(found))

    def alike(members, siblings):
        known, all_known = ([j for j in (judged(*m) for m in some) if j is not None] for some in (members, siblings))
        mean = sum(all_known) / max(len(all_known), 1)
        return bool(known) and abs(sum(known) - len(known) * mean) <= 2 * (len(known) * mean * (1 - mean)) ** 0.5

    groups = {f: defaultdict(list) for f in (template, family)}
    for page in pages:
        for f, members in groups.items():
            members[f(*page)].append(page)
    shares = {}
    for page in {*pages}:
        own, siblings = groups[template][template(*page)], groups[family][family(*page)]
        if alike(own, siblings):
            own = [p for p in siblings if alike(groups[template][template(*p)], siblings)]
        shares[page] = share(own, share(siblings, share([p for p in pages if p[0] == page[0]], 0.5)))
    return shares


def test_shares_match_a_tree_built_in_memory_and_hosts_stand_alone(spark):
    rng, rules = random.Random(8), (("a.test", "/x/q", "block"), ("a.test", "/y/q", "block"), ("a.test", "/z/", "allow"), ("b.test", "/x/", "block"))
    words = [a + b for a in "abcqrst" for b in "klmno"]
    pages = [(rng.choice(["a.test", "b.test", "c.test"]), "/" + "/".join([rng.choice("xyzw"), rng.choice(words), rng.choice(["", "7", "end"])])) for _ in range(500)]

    def shares(pages):
        rows = spark.createDataFrame([(1, f"http://{h}{p}", "") for h, p in pages], SCHEMA)
        return {(r.host, r.path): (r.verdict, round(r.blocked_share, 9)) for r in judge_urls(rows, rules).collect()}

    found = shares(pages)
    assert {page: share for page, (_, share) in found.items()} == {page: round(share, 9) for page, share in by_tree(pages, rules).items()}
    assert len({found[p][1] for p in pages if by_rule_of(rules, *p) is None}) > 5
    more = shares(pages + [("d.test", f"/x/{i}") for i in range(300)] + [("b.test.d", "/x/a")] * 900)
    assert {page: more[page] for page in found} == found


def by_rule_of(rules, host, path):
    return next((v for h, p, v in rules if h == host and path.startswith(p)), None)


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
