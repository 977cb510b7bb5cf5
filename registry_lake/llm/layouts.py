"""Labelled web pages for training a text extractor.

Pages are laid out by common conventions of site templates, given here as lists,
and filled with text from stored pages. Elements of the article carry the
attribute ``data-main``, which only the training reads.
"""

from __future__ import annotations

import html
import random

#: Opening tags under which sites put the article.
ARTICLES = [
    "article", "main", "article class=post", 'div class="entry-content"', 'div class="post-content"', "div id=content",
    'div class="article-body"', 'div class="story"', 'section class="content"', 'div itemprop="articleBody"', 'div class="text"',
    "div role=main", "div", "td",
]
#: Opening tags of everything that surrounds an article, by kind.
SURROUNDINGS = {
    "menu": ["nav", "div class=menu", "ul class=navbar", 'div class="main-navigation"', "div id=nav", "div class=breadcrumbs", "div role=navigation"],
    "header": ["header", "div id=header", 'div class="site-header"', "div class=masthead", "div class=topbar", "div role=banner"],
    "sidebar": ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", 'div class="related-posts"', "section class=recommended", "div class=trending"],
    "notice": ['div class="cookie-notice"', "div id=cookie-banner", "div class=consent", "div class=alert", "div class=notice", "div role=dialog", "div class=popup", "div class=modal", "div class=gdpr", "div class=paywall"],
    "advert": ["div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "div class=promo", "div id=ad-top", "ins class=adsbygoogle", "aside class=ad"],
    "form": ["form", "form class=newsletter", "form id=search", "div class=subscribe", "form class=login", "div class=signup"],
    "comments": ["section class=comments", "div id=comments", "ol class=commentlist", "article class=comment", 'div class="comment-body"', "div class=discussion", "div class=replies", "div id=disqus_thread"],
    "footer": ["footer", "div id=footer", 'div class="site-footer"', "div class=copyright", "div class=legal", "div role=contentinfo"],
    "sharing": ["div class=share", "div class=social", "ul class=tags", 'div class="share-buttons"'],
}
BEFORE, AFTER = ("header", "menu", "notice", "advert", "form", "sharing", "sidebar"), ("sidebar", "comments", "advert", "form", "notice", "sharing", "menu", "footer")
INSIDE = ("advert", "sidebar", "form", "sharing", "notice", "comments")


def _wrapped(opening: str, body: str) -> str:
    return f"<{opening}>{body}</{opening.split()[0]}>"


def _surrounding(rng: random.Random, kind: str, texts: list[str]) -> str:
    said = lambda: html.escape(rng.choice(texts))
    short = lambda: html.escape(" ".join(rng.choice(texts).split()[:rng.randint(1, 5)]))
    if kind in ("menu", "sharing") or kind in ("footer", "sidebar", "header") and rng.random() < 0.4:
        body = "".join(f"<li><a href='/'>{short()}</a></li>" for _ in range(rng.randint(2, 7)))
        body = f"<ul>{body}</ul>" if rng.random() < 0.7 else body.replace("li>", "span>")
    elif kind == "form":
        body = f"<label>{short()}</label><input name=q><p>{said()}</p><button>{short()}</button>"
    elif kind == "comments":
        body = "".join(f"<div><b>{short()}</b><p>{said()}</p></div>" for _ in range(rng.randint(1, 5)))
    else:
        body = rng.choice([said(), f"<p>{said()}</p>", f"<h3>{short()}</h3><p>{said()}</p>", f"&copy; {short()} &middot; {said()}"])
    return _wrapped(rng.choice(SURROUNDINGS[kind]), body)


def labelled_page(rng: random.Random, texts: list[str]) -> str:
    """One page; ``texts`` are passages to fill it with."""
    parts = []
    for k in range(rng.choice([1, 2, 4, 6, 10, 16])):
        said = html.escape(" ".join(rng.choices(texts, k=rng.choice([1, 1, 2, 4]))))
        said = " ".join(said.split()[:rng.choice([2, 8, 400, 400, 400])])
        tag = "h1" if k == 0 and rng.random() < 0.7 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "figcaption", "div"])
        part = f"<{tag} data-main>{said}</{tag}>"
        parts.append(f"<header>{part}</header>" if tag == "h1" and rng.random() < 0.3 else part)
        if rng.random() < 0.05:
            parts.append(_surrounding(rng, rng.choice(INSIDE), texts))
    article = _wrapped(rng.choice(ARTICLES), "".join(parts))
    if rng.random() < 0.3:
        article = _wrapped(rng.choice(["div class=container", "div id=page", "main", "div class=wrapper"]), article)
    around = lambda kinds: "".join(_surrounding(rng, k, texts) for k in kinds if rng.random() < 0.4)
    return f"<html><body>{around(BEFORE)}{article}{around(AFTER)}</body></html>"


def labelled_pages(texts: list[str], count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng, texts or ["text"]) for _ in range(count)]
