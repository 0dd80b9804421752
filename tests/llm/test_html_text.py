"""Page layouts in which side elements surround the article or look like it; all pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from treeline.llm.html_text import main_text

TEXT = "A long paragraph, with commas, and words that go on for a while. " * 4
PARAGRAPH = f"<p>{TEXT}</p>"
LINKS = '<a href="/">one</a> | <a href="/">two</a>'


@pytest.mark.parametrize("page, kept", [
    (f'<div class="site has-sidebar"><article>{PARAGRAPH}</article><div class="sidebar">side</div></div>', [TEXT]),
    (f'<div class="content-sidebar-wrap"><main>{PARAGRAPH}</main><div class="sidebar-left">side</div></div>', [TEXT]),
    (f'<div class="comments-open"><main>{PARAGRAPH}</main><nav>{LINKS}</nav></div>', [TEXT]),
    (f'<form action="/"><div>{PARAGRAPH}<p>Short end.</p></div><footer>foot</footer></form>', [TEXT, "Short end."]),
    (f"<p title=it's>{TEXT}</p><p>Isn't it?</p>", [TEXT, "Isn't it?"]),
    (f'<article>{PARAGRAPH}<p class="share-price">The price rose.</p><div class="share-buttons">Share</div></article>', [TEXT, "The price rose."]),
    (f'<article class="post comments-open">{PARAGRAPH}</article><div id="comments"><article class="comment">{PARAGRAPH * 5}</article></div>', [TEXT]),
    (f'<div>{PARAGRAPH}</div><div class="comment-list">{PARAGRAPH * 3}</div>', [TEXT]),
    (f'<div>{LINKS}<div>{PARAGRAPH}</div><div>{LINKS}</div></div>', [TEXT]),
    (f'<article>{PARAGRAPH}<p>Seen <span class="share">Share!</span>by <b>all</b>.</p></article>', [TEXT, "Seen by all."]),
    (f'<article>{PARAGRAPH}<p hidden>gone</p><div style="display: none">gone</div><p data-class="menu">Here.</p></article>', [TEXT, "Here."]),
    ("<nav>only a menu</nav><p>x</p>", ["only a menu", "x"]),
])
def test_article_and_nothing_else(page, kept):
    assert main_text(page) == "\n".join(t.strip() for t in kept)


@pytest.mark.parametrize("page", ["<div>" * 8000 + PARAGRAPH, "<div>word" * 8000, "<b>word" * 8000, "</i>" * 8000 + "<i>word</b>" * 8000,
                                  f'<div class="{"nav_" * 50000}x">word</div>', "<p x=" + "'=" * 50000 + ">word"])
def test_deep_pages_take_no_longer_than_flat_ones(page):
    began = time.process_time()
    assert main_text(page)
    assert time.process_time() - began < 1
