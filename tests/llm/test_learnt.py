import hashlib
import random
from collections import Counter

from salesmart.llm.fingerprint import fingerprint_documents
from salesmart.llm.quality import learn_quality, score_quality
from salesmart.llm.url_filter import RULES, judge_urls, labelled_by_content

DRAW = random.Random(6)


def prose(n=120):
    return " ".join("".join(DRAW.choices("etaoinshr", k=DRAW.randint(2, 8))) for _ in range(n))


def test_held_out_quality(spark, documents):
    # Made-up junk: shouted words and one word over and over.
    junk = lambda k: prose().upper().replace(" ", "!! ") if k % 2 else " ".join([prose(1)] * 80)
    texts = {i: (prose() if i % 3 else junk(i)) for i in range(240)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    docs = documents([*texts.items(), (900, None), (901, "")])
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(120, 240)]
    assert sum(right) / len(right) > 0.95
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    none = learn_quality(docs, labels.limit(0))
    assert {r.quality_score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(documents([]), none).count() == 0


def test_fingerprints(documents):
    a, b = prose(), prose()
    rows = [(1, a), (2, b), (3, a), (8, None), (9, ""), (10, "é€😀x"), (4, a[:-40] + b[:40])] + [(i, prose(20)) for i in range(20, 150)]
    got = {r.doc_id: r for r in fingerprint_documents(documents(rows)).collect()}
    order = sorted(dict(rows), reverse=True)
    texts = {i: t or "" for i, t in rows}
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[following][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(texts[i])
    assert got[1].fingerprint == got[3].fingerprint != got[2].fingerprint and got[8].fingerprint == got[9].fingerprint
    assert got[4].near_next > 0.5 and got[3].near_next < 0.3 < got[2].near_edited
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got.values())
    assert fingerprint_documents(documents([])).count() == 0
    assert fingerprint_documents(documents([(1, a), (1, a), (None, b)])).count() == 3


def test_likeness_is_that_of_weighted_words(documents):
    """Made-up texts with one heavy word in common, against their exact generalised Jaccard similarity."""
    def weighted(a, b):
        a, b = Counter(a.split()), Counter(b.split())
        return sum((a & b).values()) / max(1, sum((a | b).values()))

    texts = {}
    for k in range(150):
        own = " ".join(f"w{k}x{j}" for j in range(60))
        texts[k] = " ".join(["the"] * (100 if k < 50 else 10 * (k % 12))) + "  \n" + own + " common" * (k % 7)
    got = {r.doc_id: r for r in fingerprint_documents(documents(texts.items())).collect()}
    errors = [got[k].near_next - weighted(texts[k], texts[k - 1]) for k in range(1, 150)]
    assert abs(sum(errors[:49]) / 49) < 0.03 and abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.0625 * 4.5


def by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = rest[:cut].lower(), rest[cut:]
        path = rest[:min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_rules_and_learnt_verdicts(spark):
    urls = [f"http{'s' * (i % 2)}://{'www.' * (i % 3 == 0)}site{i}.example.{t}/{l}/{i}{'?a=1&b=2' * (i % 4 == 0)}"
            for i, (t, l) in enumerate([(t, l) for t in ("net", "org", "com") for l in ("en", "de", "fr")] * 12)]
    urls += [None, "", "no address", "HTTP://A.NET", "http://a.net/", "x://y://z.org/fr/1#q", "http://notexample.net/en/", "http://Example.NET/en/?q#f"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, says = by_hand(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (says or ("block" if r.score >= 0.5 else "allow"))
    known = [r for r in rows if r.rule]
    assert sum((r.score >= 0.5) == (r.verdict == "block") for r in known) / len(known) > 0.85
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_addresses_of_junk_pages_on_unseen_hosts(spark):
    """Made-up pages: junk stands under long numbers with many parameters, whatever the host."""
    junk = lambda k: k % 3 == 0
    page = lambda k: f"<style>p{{}}</style><p>{'Buy%%% now### *** $$$ ' * 9 if junk(k) else prose(40)}</p><!-- $$$$$$$$ -->"
    tail = lambda k: f"item/{k * 7919}{k * 104729}?a={k}&b=1&c=2" if junk(k) else f"guide/{prose(2).replace(' ', '-')}"
    rows = [(k, f"https://{prose(1)}{k % 40}.example.com/en/{tail(k)}", page(k)) for k in range(600)]
    known = spark.createDataFrame(rows[:300] + rows[:1] * 500 + [(-1, None, "x"), (-2, "http://a.com/", None)], "page_id long, url string, html string")
    labels = labelled_by_content(known)
    assert labels.count() == 800 and {r.url: r.blocked for r in labels.collect()} == {u: int(junk(k)) for k, u, _ in rows[:300]}
    new = spark.createDataFrame([(k, u.replace("example", "elsewhere")) for k, u, _ in rows[300:]], "page_id long, url string")
    got = judge_urls(new, labels).collect()
    assert all(r.rule is None for r in got)
    assert sum((r.verdict == "block") == junk(r.page_id) for r in got) / len(got) > 0.95
