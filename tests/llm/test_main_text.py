"""Main text of pages with faulty markup, of pages without an article element, and of deeply nested ones."""

import random
from html import escape
from html.parser import HTMLParser

import pytest

from carewatch.llm.main_text import extract_main_text, main_text

LONG = "This sentence belongs to the text and goes on for quite some time, since running text does so. Then it ends."
NOTICE = "We use cookies to give you the best experience on this site. By going on you agree to this, as our policy says."


@pytest.mark.parametrize("page, text", [
    (f"<p data-x=it's>{LONG}</p><p>More.</p>", f"{LONG}\n\nMore."),
    (f'<p class="x>{LONG}</p><p class="y">More.</p>', f"{LONG}\n\nMore."),
    (f'<p title="a > b">{LONG}</p>', LONG),
    (f"<a name=top><p>{LONG}</p>", LONG),
    (f"<p><a href=/x>{LONG}<p>{LONG}</p>", f"{LONG}\n\n{LONG}"),
    (f"<button>Menu<p>{LONG}</p>", f"Menu\n\n{LONG}"),
    (f"<!--><p>{LONG}</p>", LONG),
    (f"<p>{LONG}</p><p class='cut", LONG),
])
def test_faulty_markup_loses_no_text(page, text):
    assert main_text(page) == text


def test_cookie_notices_are_told_by_what_they_say():
    assert main_text(f"<div class='gdpr'>{NOTICE}</div><div><p>{LONG}</p><p>End.</p></div>") == f"{LONG}\n\nEnd."
    assert main_text(f"<div><p>{LONG}</p></div><div><p>{NOTICE}</p></div>") == LONG
    within = f"<div>{LONG}</div><div>{NOTICE}</div><div>{LONG}</div>"
    assert main_text(within) == f"{LONG}\n\n{NOTICE}\n\n{LONG}"
    assert main_text(f"<div>{NOTICE}</div>") == NOTICE


class Paragraphs(HTMLParser):
    """Text of all p elements outside nav and footer."""

    def __init__(self):
        super().__init__()
        self.found, self.skipped, self.open = [], 0, False

    def handle_starttag(self, tag, attrs):
        self.skipped += tag in ("nav", "footer")
        if tag == "p" and not self.skipped:
            self.open = True
            self.found.append("")

    def handle_endtag(self, tag):
        self.skipped -= tag in ("nav", "footer")
        self.open = self.open and tag != "p"

    def handle_data(self, data):
        if self.open and not self.skipped:
            self.found[-1] += data


def test_pages_without_article_equal_a_plain_parser(spark):
    """Random pages of this test: a menu, paragraphs with inline markup and odd characters, a footer."""
    rng = random.Random(5)
    words = ["river", "bridge", "it's", "a < b", "R&D", "Straße", "日本", "\"so\"", "walks", "slowly"]
    pages = []
    for _ in range(60):
        paragraphs = []
        for _ in range(rng.randint(1, 6)):
            said = [escape(rng.choice(words)) for _ in range(rng.randint(25, 60))]
            said[3] = f"<b title=\"x > 'y'\">{said[3]}</b>"
            said[9] = f"<a href='/page?a=1&amp;b=2'>{said[9]}</a>"
            paragraphs.append(f"<p class=c{rng.randint(1, 9)}>{' '.join(said)}</p>")
        links = "".join(f"<li><a href=/{i}>{rng.choice(['Home', 'News', 'About us'])}</a></li>" for i in range(5))
        pages.append(f"<html><body><nav><ul>{links}</ul></nav><div id=c>{''.join(paragraphs)}</div><footer><p>{LONG}</p></footer></body></html>")
    rows = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).collect()
    assert len(rows) == len(pages)
    for row in rows:
        plain = Paragraphs()
        plain.feed(row["html"])
        assert row["text"] == "\n\n".join(plain.found)


def test_empty_tables_and_deep_nesting(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id int, html string")).collect() == []
    assert main_text("<div>" * 50_000 + LONG) == LONG
    assert main_text("<a " * 50_000) == ""
