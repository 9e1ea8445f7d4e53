"""Replica audits and main texts of pages. Damaged records and pages are made up for these tests."""

import pytest
from texts import prose

from audora.llm import fixity, html_text

SCHEMA = "file string, offset long, content string"


@pytest.fixture(scope="module")
def records():
    return [(f"f{f}", i * 70_000, prose(f * 100 + i, 12)) for f in range(3) for i in range(60)]


def test_audit_finds_exactly_what_differs(spark, records):
    damaged = {r[:2]: r for r in records}
    damaged["f1", 70_000] = ("f1", 70_000, "damaged")
    damaged["f1", 30 * 70_000] = ("f1", 30 * 70_000, None)
    del damaged["f2", 0]
    damaged["f2", 99_000_000] = ("f2", 99_000_000, "extra")
    found = fixity.audit(spark.createDataFrame(records, SCHEMA), spark.createDataFrame(list(damaged.values()), SCHEMA))
    assert sorted((r.file, r.offset, r.status) for r in found.collect()) == [
        ("f1", 70_000, "changed"), ("f1", 2_100_000, "changed"), ("f2", 0, "missing right"), ("f2", 99_000_000, "missing left"),
    ]


def test_equal_and_empty_replicas(spark, records):
    full, none = spark.createDataFrame([*records, records[0], (None, 1, "x")], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert fixity.audit(full, full.orderBy("content")).collect() == []
    assert fixity.audit(none, none).collect() == []
    assert {r.status for r in fixity.audit(full, none).collect()} == {"missing right"}


LONG, OTHER = prose(1, 60), prose(2, 60)
PAGES = {
    f"<nav><a>x</a></nav><article><header><h1>A &amp; B</h1></header><p>{LONG}<p>Short.</article><footer>f</footer>": f"A & B\n\n{LONG}\n\nShort.",
    f"<div class='site-menu'><a>x</a></div><div><h1>T</h1><p>{LONG}</p><p>Short.</p><p>{OTHER}</p></div><div id=comments><p>{LONG}</div>": f"T\n\n{LONG}\n\nShort.\n\n{OTHER}",
    f"<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><main><p>{LONG}<br>a\n  b</p><aside>{OTHER}</aside><form>f</form></main>": f"{LONG}\n\na b",
    f"<article><p>{LONG}</p><div class='cookie-notice'>ok?</div><script>x('</p>')</script><section class='comments'><p>{OTHER}</p></section></article>": LONG,
    f"<ul><li><a>a</a><li><a>b</a><li><a>c</a><li><a>d</a></ul><div><div><p>{LONG}</p></div><div><h2>T</h2><p>{OTHER}</p></div></div>": f"{LONG}\n\nT\n\n{OTHER}",
    f"<div><p>{LONG}</p><blockquote><p>{OTHER} {OTHER}</p></blockquote></div>": f"{LONG}\n\n{OTHER} {OTHER}",
    f"<div><div>{f'<p>{LONG}</p>' * 12}</div><div><p>{OTHER}</p></div></div>": "\n\n".join([LONG] * 12 + [OTHER]),
    f"<article><p>{LONG}</p><p>{OTHER}</p><p>{LONG}</p></article>{'<p><a>x</a></p>' * 5}<article><p>Brief.</p></article>": f"{LONG}\n\n{OTHER}\n\n{LONG}\n\nBrief.",
    f"<div class='content has-sidebar'><article><p>{LONG}</p></article><div class='main-sidebar'>{OTHER}</div></div>": LONG,
    f"<div class='no-sidebar'><p>{LONG}</p><p>{OTHER}</p></div>": f"{LONG}\n\n{OTHER}",
    f"<div class='sidebar-left'><article><p>{LONG}</p></article><div class='related'><article>{OTHER[:90]}</article></div></div>": LONG,
    f"<form><div id='nav-layout'><p>{LONG}</p><p>{OTHER}</p></div></form>": f"{LONG}\n\n{OTHER}",
    f"<main><div class='menu-open'><p>{LONG}</p></div></main>": LONG,
    f"<article><p>{LONG}</p><h2 id='related-work'>Related</h2><h2 id='search'>Search</h2><h3 id='comments-in-python'>Comments</h3><h2 id='social-history'>History</h2>"
    f"<div class='share-price'>Up</div><section id='cookies'><h2>Cookies</h2><p>{OTHER}</p></section><div class='ad'>Buy</div><div class='share-buttons'>Share</div>"
    f"<div id='comments'>Nice</div><div class='cookie-banner'>Yes</div><form>f</form></article>": f"{LONG}\n\nRelated\n\nSearch\n\nComments\n\nHistory\n\nUp\n\nCookies\n\n{OTHER}",
    f"<div><h1 id='menu'>Menus</h1><p id='notice'>{LONG}</p><p>{OTHER}</p></div>": f"Menus\n\n{LONG}\n\n{OTHER}",
    f"<article><p>One line.</p></article><div class='cookie-notice'>{OTHER}</div>": "One line.",
    "<article><p>One.</article>": "One.",
    "": "",
    None: "",
    "<nav><a>only</a></nav>": "",
    "plain text": "plain text",
    "<p>open <b>tags <i>everywhere": "open tags everywhere",
}


def test_main_text(spark):
    pages = spark.createDataFrame(list(enumerate(PAGES)), "page_id long, html string")
    found = html_text.extract(pages).orderBy("page_id").collect()
    assert [r.text for r in found] == list(PAGES.values())
