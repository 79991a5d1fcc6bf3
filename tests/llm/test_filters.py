"""URL filter, benchmark decontamination and the corpus pipeline on small rows."""

from __future__ import annotations
from tests.llm.rows import documents, prose

from gridflow.llm import decontamination, urls


def test_rules_and_url_parts(spark):
    cases = {
        None: ("", "", None),
        "no scheme.org/": ("", "", None),
        "http://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/"),
        "x://org?q=http://b.com/de/": ("org", "", None),
        "http://b.com/de/1": ("b.com", "/de/1", "com/de/"),
        "http://notcom/de/": ("notcom", "/de/", None),
        "http://É.com/fr/": ("É.com", "/fr/", "com/fr/"),
    }
    rows = [(i, url, None) for i, url in enumerate(cases)]
    found = urls.judge_pages(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).orderBy("page_id").collect()
    assert len(found) == len(cases) + 1
    assert [(r["host"], r["path"], r["rule"]) for r in found[1:]] == list(cases.values())
    assert all(r["verdict"] == urls.RULES[r["rule"]] for r in found if r["rule"])
    assert urls.judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_distrust_goes_against_links_and_trust_along_them(spark):
    link = lambda host: f'<a class="x" href="https://{host}/page">x</a>'
    pages = [
        (1, "http://good.aa/", link("friend.bb")),
        (2, "http://friend.bb/", ""),
        (3, "http://bad.cc/", ""),
        (4, "http://fan.dd/", link("BAD.cc") * 3),
        (5, "http://stranger.ee/", None),
    ]
    found = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), {"good.aa/": "allow", "bad.cc/": "block"})
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_edited_benchmark_items_are_found(spark):
    items = [prose(i, 40) for i in range(1000, 1020)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    words = items[3].split()
    words[10], words[25:27] = "other", ["put", "in", "here"]
    texts = [None, "", "two words", prose(1, 300), prose(2, 200) + "\n" + items[7].upper() + "\n" + prose(3, 100), prose(4, 9_000) + " " + " ".join(words)]
    found = decontamination.find_leaks(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(5, 7), (6, 3)}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(documents(spark, []), benchmark).count() == 0


def test_items_with_edits_all_over_are_found_beside_exact_copies(spark):
    items = [prose(i, 40) for i in range(1000, 1003)]
    replaced = lambda text: " ".join("other" if i % 6 == 5 else w for i, w in enumerate(text.split()))
    parts = items[1].split()
    widened = " ".join([*parts[:16], *["new"] * 21, *parts[16:24], *["new"] * 18, *parts[24:]])
    texts = [prose(1, 100) + " " + replaced(items[0]) + " " + prose(2, 100), replaced(items[2]), items[2], widened]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 2), (3, 2), (4, 1)}
    assert (found[1, 0]["first_word"], found[1, 0]["last_word"]) == (100, 140)
    assert (found[3, 2]["score"], found[4, 1]["score"]) == (1.0, 41 / 80)
