"""Labelled training pages for main-text extraction, made from page layouts.

Real pages come without labels, so pages are composed from the parts that sites use:
an article in one of several kinds of markup, and around and inside it menus, notices,
adverts, forms, comments and other furniture.  The words are random; only structure
and attributes can tell the parts apart.
"""

from __future__ import annotations

import random

#: Opening tags of the main part, and of parts that are not main text.
MAIN = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="article"', 'div class="entry-content"',
        'div class="story"', 'section class="main-text"', 'div role="main"', 'div class="page"', "div", "body-only"]
MENUS = ["nav", 'div class="menu"', 'ul class="nav-links"', 'div id="breadcrumbs"', "header", 'div class="top-header"',
         'div class="related-links"', 'aside class="sidebar"', 'div class="tags"', 'div class="pagination"']
SENTENCES = ['div class="ad"', 'div class="advert banner"', 'div class="promo"', 'div class="cookie-notice"', "footer",
             'div class="footer"', 'div class="sponsored"', "aside", 'div class="sidebar widget"', 'div class="newsletter-signup"',
             'div class="share-bar"', 'div class="notice"', 'p class="copyright"', 'div class="popup"', 'div class="disclaimer"']
COMMENTS = ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="discussion replies"']


def _words(rnd: random.Random, low: int, high: int) -> str:
    words = ["".join(rnd.choice("aeiounrstlm") for _ in range(rnd.randint(1, 10))) for _ in range(rnd.randint(low, high))]
    for at in range(rnd.randint(5, 12), len(words), rnd.randint(5, 15)):
        words[at] += rnd.choice([".", ","])
    return " ".join(words).capitalize() + rnd.choice([".", ".", ""])


def _close(opening: str) -> str:
    return f"</{opening.split()[0]}>"


def _menu(rnd: random.Random) -> str:
    tag = rnd.choice(MENUS)
    links = "".join(f'<li><a href="/{k}">{_words(rnd, 1, 3)}</a></li>' for k in range(rnd.randint(2, 9)))
    return f"<{tag}>" + (links if tag.startswith("ul") else f"<ul>{links}</ul>") + _close(tag)


def _sentence(rnd: random.Random) -> str:
    tag = rnd.choice(SENTENCES)
    text = _words(rnd, 2, 40)
    return f"<{tag}>" + (f"<p>{text}</p>" if rnd.random() < 0.4 and tag[0] != "p" else text) + _close(tag)


def _form(rnd: random.Random) -> str:
    return f"<form><label>{_words(rnd, 1, 3)}</label><input name=q><button>{_words(rnd, 1, 2)}</button></form>"


def _comments(rnd: random.Random) -> str:
    tag = rnd.choice(COMMENTS)
    each = "".join(f'<div class="comment"><b>{_words(rnd, 1, 2)}</b><p>{_words(rnd, 3, 60)}</p></div>' for _ in range(rnd.randint(1, 5)))
    return f"<{tag}>{each}{_close(tag)}"


def _main(rnd: random.Random) -> list[str]:
    """Blocks of main text, each in markup of its own and marked as wanted."""
    blocks = [f"<h1 data-main>{_words(rnd, 2, 10)}</h1>"] if rnd.random() < 0.8 else []
    for _ in range(rnd.choice([0, 1, 2, 4, 8, 15])):
        kind = rnd.random()
        text = _words(rnd, 1, rnd.choice([3, 20, 120]))
        if kind < 0.75:
            blocks.append(f"<p data-main>{text}" + rnd.choice(["</p>", "</p>", "</p>", "<br>", ""]))
        elif kind < 0.82:
            blocks.append(f"<h2 data-main>{text[:60]}</h2>")
        elif kind < 0.9:
            blocks.append("<ul data-main>" + "".join(f"<li data-main>{_words(rnd, 2, 15)}</li>" for _ in range(rnd.randint(2, 5))) + "</ul>")
        elif kind < 0.95:
            blocks.append(f"<blockquote data-main>{text}</blockquote>")
        else:
            blocks.append(f"<table data-main><tr data-main><td data-main>{_words(rnd, 1, 4)}</td><td data-main>{_words(rnd, 1, 4)}</td></tr></table>")
    return blocks or [f"<p data-main>{_words(rnd, 5, 50)}</p>"]


def training_pages(count: int, seed: int = 11) -> list[str]:
    """HTML pages whose main-text blocks carry the attribute ``data-main``."""
    rnd, pages = random.Random(seed), []
    for _ in range(count):
        around = [_menu, _menu, _sentence, _sentence, _form, _comments]
        main = _main(rnd)
        for _ in range(rnd.choice([0, 0, 1, 2])):
            main.insert(rnd.randint(1, len(main)), rnd.choice([_menu, _sentence, _sentence, _form])(rnd))
        if rnd.random() < 0.3:
            main.append(_comments(rnd))
        tag = rnd.choice(MAIN)
        inner = "".join(main) if tag == "body-only" else f"<{tag}>{''.join(main)}{_close(tag)}"
        if rnd.random() < 0.4:
            inner = f'<div class="{rnd.choice(["wrapper", "container", "layout", "row"])}">{inner}{rnd.choice(around)(rnd)}</div>'
        before = "".join(rnd.choice(around[:5])(rnd) for _ in range(rnd.randint(0, 4)))
        after = "".join(rnd.choice(around)(rnd) for _ in range(rnd.randint(0, 4)))
        pages.append(f"<html><head><title>{_words(rnd, 1, 5)}</title></head><body>{before}{inner}{after}</body></html>")
    return pages
