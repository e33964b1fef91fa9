"""The densities of a page choose its article; all pages are made up for the test."""

import time

import pytest

from tarmac.llm.html import main_text

PROSE = [f"Sentence {i} tells a little more of the story, with enough words to be read as prose by anyone." for i in range(6)]
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12)) + "</ul>"


def page(open_tag: str, close_tag: str, article: str = "".join(f"<p>{x}</p>" for x in PROSE)) -> str:
    return f"<html><body><div>{LINKS}</div>{open_tag}{article}{close_tag}<div>{LINKS}</div></body></html>"


@pytest.mark.parametrize("tags", [("<div>", "</div>"), ("<article>", "</article>"), ("<main><section>", "</section></main>"), ("<div><div><div>", "</div></div></div>")])
def test_any_element_can_hold_the_article(tags):
    assert main_text(page(*tags)) == "\n\n".join(PROSE)


def test_an_article_element_of_links_does_not_win():
    html = page("<div>", "</div>").replace(f"<body><div>{LINKS}</div>", f"<body><article>{LINKS}</article>")
    assert main_text(html) == "\n\n".join(PROSE)


@pytest.mark.parametrize("name, kept", [("related-work", True), ("social-history", True), ("comment-free", True), ("text", True),
                                        ("related-articles", False), ("comments-area", False), ("user-comments", False), ("ad", False), ("cookie-notice", False)])
def test_class_names(name, kept):
    part = f'<div class="{name}"><p>{PROSE[0]} Again.</p></div>'
    text = main_text(page("<div>", "</div>", "".join(f"<p>{x}</p>" for x in PROSE) + part))
    assert text == "\n\n".join(PROSE + [PROSE[0] + " Again."] * kept)


def test_odd_pages():
    assert main_text("") == main_text("<p></p>") == main_text("<script>var a = 1</script>") == ""
    assert main_text("no tags &amp; one\n line") == "no tags & one line"
    assert main_text("<div><p>one<p>two</div></b></div>") == "one\n\ntwo"


def test_deep_pages_with_stray_tags_take_linear_time():
    began = time.process_time()
    assert main_text("<div></h1>" * 9000 + "text") == "text"
    assert time.process_time() - began < 1
