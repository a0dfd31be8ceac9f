"""Main text of small pages made up for the tests."""

import random

import pytest

from tipster.llm.page_text import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to keep you signed in.</div><div class="wrap"><article>
<h1>A headline &amp; more</h1><p>First  paragraph with <b>bold</b>
words&nbsp;and a <a href="x">link</a>.<p>Second paragraph<br>of the text, somewhat longer than the first one.
<form><label>Name</label><input></form><div class="ad">Buy this now, it is cheap.</div></article>
<section id="comments"><p>A reader's comment that goes on for quite a while, longer than any paragraph above it.</p></section>
<aside>Related things</aside></div><footer>&copy; Site</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == ("A headline & more\nFirst paragraph with bold words and a link.\n"
                               "Second paragraph of the text, somewhat longer than the first one.")


def test_sections_are_all_kept():
    sections = "".join(f"<section><h2>Part {n}</h2><p>{'Words of a part. ' * n}</p><p>More of them here.</p></section>" for n in (3, 9, 5))
    text = main_text(f"<body><main>{sections}</main></body>")
    assert text.count("\n") == 8 and text.startswith("Part 3\nWords") and "Part 9" in text and "Part 5" in text


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">{}</div>', '<div class="post no-comments">{}</div>', '<div class="sidebar-right">{}</div>',
    '<form id="aspnetForm">{}</form>', '<form><div class="widget">{}</div></form>', '<div class="comments-open"><h1>News</h1>{}</div>'])
def test_wrappers_named_after_other_parts(wrapper):
    lines = [f"Paragraph {n} of the article, {'with some more words ' * n}and an end." for n in range(1, 9)]
    around = '<nav><a href="/">Home</a></nav>{}<div class="comments"><p>A comment.</p></div><footer>The site, its makers</footer>'
    text = main_text(f"<body>{around.format(wrapper.format(''.join(f'<p>{line}</p>' for line in lines)))}</body>")
    assert text.removeprefix("News\n") == "\n".join(lines)


def test_every_block_in_a_widget():
    lines = [f"Paragraph {n} of the article, with some more words and an end." for n in range(9)]
    blocks = "".join(f'<div class="elementor-element elementor-widget"><div><p>{line}</p></div></div>' for line in lines)
    assert main_text(f"<body><div>{blocks}</div><footer>The site</footer></body>") == "\n".join(lines)


def test_long_comments_and_notices_do_not_replace_a_short_article():
    article = "A short article that says in two sentences what there is to say. This is the second of them, and it is the last one."
    for name in ("comments", "cookie-notice"):
        others = f'<div class="{name}">{"<p>Somebody else wrote this, and at length.</p>" * 25}</div>'
        assert main_text(f"<body><div><h1>News</h1><p>{article}</p></div>{others}</body>") == f"News\n{article}"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<html><body></body></html>") == main_text("<script>x") == ""
    assert main_text("just text &lt;b&gt;") == "just text <b>"
    assert main_text("<p>open <b>tags <i>only") == "open tags only"
    head = "<html><head><meta charset=utf-8><title>T</title><script>x</script><style>p{}</style><noscript><p>Off</p></noscript>"
    for start in ("<body>", "</head>", "<body><div>", "<link>\n", "<noscript><body>"):
        assert main_text(f"{head}{start}<p>The text.</p>") == "The text."
    assert main_text(f"{head}The text.") == "The text."
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_nothing_in_the_article_goes_for_its_topic():
    lines = ["Navigation", "How ships found their way.", "Social policy", "It changed in that year.", "Related work",
             "Others have looked at this before, and at length.", "The share price fell by half."]
    article = """<h2 id="navigation">{}</h2><p>{}</p><h2 id="social-policy">{}</h2><p>{}</p>
        <section id="related-work"><h2>{}</h2><p>{}</p></section><p class="share-price">{}</p>""".format(*lines)
    comments = '<div class="commentlist"><p>A reader wrote this.</p><p>And another one this, which is longer.</p></div>'
    assert main_text(f"<body><article>{article}{comments}</article></body>") == "\n".join(lines)


@pytest.mark.parametrize("seed", range(40))
def test_pages_built_from_known_blocks(seed):
    """Pages of random articles between the usual other parts; every block of the article comes back, and nothing else."""
    choose = random.Random(seed)
    words = lambda low, high: " ".join(choose.choices("the a of sea ship wind trade port and was by old new".split(), k=choose.randint(low, high)))
    links = lambda n: "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(n))
    blocks, html = [], ""
    for k in range(choose.randint(4, 14)):
        text = f"{k} {words(20, 60)}"
        kind = choose.choice(["<p>{}</p>", "<p class='note-{}'>".format(k) + "{}</p>", "<h2 id='menu'>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>"])
        blocks.append(text)
        html += kind.format(text.replace(" ship", " <b>ship</b>").replace(" and ", " &#97;nd\n"))
        if choose.random() < 0.2:
            html += choose.choice([f"<div class='ad-slot'>{words(3, 9)}</div>", f"<aside>{words(3, 9)}</aside>", "<script>var a = '<p>';</script>",
                                   f"<form class='newsletter-signup'><label>{words(2, 5)}</label></form>"])
    wrapper = choose.choice(["<article>{}</article>", "<main><div class='content'>{}</div></main>", "<div class='post has-sidebar'>{}</div>"])
    comments = "".join(f"<div class='comment'><p>{words(5, 30)}</p></div>" for _ in range(choose.randint(0, 5)))
    page = f"""<html><head><title>T</title></head><body><header class="site-header"><a href="/">Home</a></header><nav><ul>{links(6)}</ul></nav>
        {wrapper.format(html)}<div id="comments">{comments}</div><div class="related-posts"><ul>{links(4)}</ul></div><footer>{words(4, 12)}</footer></body></html>"""
    assert main_text(page) == "\n".join(blocks)
