"""Labelled pages to learn from: random layouts around random sentences."""

from __future__ import annotations

import random

# Attributes that tell what a block is, taken off before anything learns from it.
MAIN_MARK, EXTRA_MARK = " data-main", " data-extra"

MAIN = ("article", "content", "main", "post", "entry", "story", "article-body", "post-content", "text", "page")
EXTRAS = {
    "nav": ("nav", "menu", "navbar", "breadcrumb", "topnav"),
    "header": ("header", "masthead", "site-header", "banner", "top-bar"),
    "footer": ("footer", "site-footer", "copyright", "bottom", "legal"),
    "aside": ("sidebar", "related", "widget", "side", "recommended"),
    "ad": ("ad", "ads", "advert", "sponsored", "promo"),
    "notice": ("cookie-notice", "consent", "notice", "alert", "popup"),
    "form": ("newsletter", "subscribe", "login", "search", "signup"),
    "comments": ("comments", "comment-list", "replies", "discussion", "user-comments"),
    "share": ("share", "social", "tags", "tools", "follow"),
}


def sentence(rng: random.Random, words: int) -> str:
    syllables = ("ka", "lo", "mi", "ter", "en", "sol", "ra", "du", "pi", "ven")
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + rng.choice((".", ".", "!", "?"))


def paragraph(rng: random.Random) -> str:
    text = " ".join(sentence(rng, rng.randint(2, 18)) for _ in range(rng.choice((1, 1, 2, 3, 5, 8))))
    return text if rng.random() < 0.8 else f'{text} <a href="/x">{sentence(rng, 2)}</a> {sentence(rng, 5)}'


def own_name(rng: random.Random) -> str:
    """An id or class as authors and editors give them to parts of an article:
    often the words of a heading, and these may be any, "comment" or "search" too."""
    if rng.random() < 0.6:
        return ""
    words = [rng.choice(rng.choice(list(EXTRAS.values()))) if rng.random() < 0.5 else sentence(rng, 1).lower().rstrip(".!?") for _ in range(rng.choice((1, 2, 2, 3)))]
    return f' {rng.choice(("id", "class"))}="{"-".join(words)}"'


def article_block(rng: random.Random, depth: int = 0) -> str:
    """A part of an article."""
    kind, name = rng.random(), own_name(rng)
    if kind < 0.64:
        return f"<p{name}>{paragraph(rng)}</p>"
    if kind < 0.70:
        return f"<h2{name}>{sentence(rng, 4)}</h2>"
    if kind < 0.76:
        items = "".join(f"<li>{sentence(rng, 7)}</li>" for _ in range(3))
        return f"<ul{name}>{items}</ul>"
    if kind < 0.80:
        return f"<blockquote{name}>{paragraph(rng)}</blockquote>"
    if kind < 0.84:
        return f"<pre{name}><code>{sentence(rng, 12)}</code></pre>"
    if kind < 0.90:
        rows = "".join("<tr>" + "".join(f"<td>{sentence(rng, rng.randint(1, 3))}</td>" for _ in range(3)) + "</tr>" for _ in range(rng.randint(2, 5)))
        return f"<table{name}>{rows}</table>"
    if kind < 0.95 or depth:
        return f'<figure{name}><img src="/i.png"><figcaption>{sentence(rng, 8)}</figcaption></figure>'
    blocks = "".join(article_block(rng, depth + 1) for _ in range(rng.randint(1, 4)))
    return f"<{(tag := rng.choice(('section', 'div')))}{name}><h2{own_name(rng)}>{sentence(rng, 4)}</h2>{blocks}</{tag}>"


def extra(rng: random.Random, kind: str) -> str:
    """A block beside the article; its tag and name may or may not tell."""
    name = rng.choice(EXTRAS[kind])
    own_tag = kind if kind in ("nav", "header", "footer", "aside", "form") else "section"
    tag = own_tag if rng.random() < 0.5 else "div"
    attribute = rng.choice((f' class="{name}"', f' id="{name}"', f' class="box {name}"', "" if tag not in ("div", "section") else f' class="{name}"'))
    links = "".join(f'<li><a href="/{i}">{sentence(rng, rng.randint(1, 3))}</a></li>' for i in range(rng.randint(3, 9)))
    if kind in ("nav", "share"):
        inner = f"<ul>{links}</ul>"
    elif kind == "comments":
        inner = "".join(f"<div class=\"{rng.choice(('comment', 'reply', 'item'))}\"><p>{paragraph(rng)}</p></div>" for _ in range(rng.randint(1, 6)))
    elif kind == "form":
        inner = f'<label>{sentence(rng, 3)}</label><input name="q"><p>{sentence(rng, 6)}</p>'
    elif kind == "aside":
        inner = f"<h3>{sentence(rng, 2)}</h3>" + (f"<ul>{links}</ul>" if rng.random() < 0.6 else f"<p>{paragraph(rng)}</p>")
    else:
        inner = rng.choice((sentence(rng, 8), f"<p>{paragraph(rng)}</p>", f'<h2>{sentence(rng, 3)}</h2><a href="/">{sentence(rng, 2)}</a>'))
    return f"<{tag}{attribute}{EXTRA_MARK}>{inner}</{tag}>"


def labelled_page(rng: random.Random) -> str:
    """A page whose article carries ``MAIN_MARK``, and each block that does not
    belong to it ``EXTRA_MARK``."""
    parts = [f"<h1>{sentence(rng, 6)}</h1>"] if rng.random() < 0.8 else []
    parts += [article_block(rng) for _ in range(rng.choice((1, 2, 4, 8, 15)))]
    inside = "".join(parts)
    if rng.random() < 0.4:
        at = rng.randint(1, len(parts))
        inside = "".join([*parts[:at], extra(rng, rng.choice(("ad", "share", "aside", "form", "comments"))), *parts[at:]])
    tag = rng.choice(("article", "main", "div", "div", "section"))
    name = f' class="{rng.choice(MAIN)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    article = f"<{tag}{name}{MAIN_MARK}>{inside}</{tag}>"
    before = [extra(rng, k) for k in rng.sample(("nav", "header", "ad", "notice", "form", "share"), rng.randint(0, 4))]
    after = [extra(rng, k) for k in rng.sample(("aside", "comments", "footer", "ad", "notice", "share", "form"), rng.randint(0, 5))]
    body = "".join([*before, article, *after])
    for _ in range(rng.randint(0, 2)):
        body = f"<div class=\"{rng.choice(('wrapper', 'container', 'row', 'page', 'layout'))}\">{body}</div>"
    return f"<html><body>{body}</body></html>"
