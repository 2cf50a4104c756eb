"""Sample web pages whose main text is marked, to train the extraction on.

Nobody has labelled the pages of a crawl, but how pages are put together is well
known: what a part is called, how it is marked up and what kind of text it
holds. Pages are composed from these habits at random, with invented words, so
that a model learns the habits and how much each can be relied on.
"""

from __future__ import annotations

import random

#: Stands before every piece of main text.
MARK = "\x02"

#: Elements, and names in class or id, that hold the main text.
MAIN_TAGS = ["article", "main", "section", "div", "div", "td"]
MAIN_NAMES = ["content", "post", "entry", "article", "story", "main", "text", "body", "page"]
#: What surrounds it: elements, names, and the kind of text inside.
AROUND = {
    "menu": (["nav", "ul", "div"], ["nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "tabs", "toc", "pagination"], "links"),
    "header": (["header", "div"], ["header", "masthead", "branding", "logo", "top", "topbar"], "short"),
    "footer": (["footer", "div"], ["footer", "copyright", "legal", "colophon", "bottom", "credits"], "short"),
    "sidebar": (["aside", "div"], ["sidebar", "widget", "related", "recommended", "popular", "teaser", "trending", "aside"], "mixed"),
    "notice": (["div", "section"], ["cookie", "cookies", "consent", "banner", "notice", "alert", "gdpr", "popup", "modal", "newsletter", "subscribe"], "prose"),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion"], "prose"),
    "form": (["form", "div"], ["form", "search", "login", "signup", "register", "contact"], "fields"),
    "comments": (["section", "div", "ol"], ["comments", "comment", "respond", "discussion", "replies", "reply", "disqus"], "talk"),
    "share": (["div", "ul"], ["share", "sharing", "social", "follow", "tags"], "links"),
}
#: What each name says an element is.
NAMES = {n: kind for kind, (_, names, _) in AROUND.items() for n in names} | dict.fromkeys(MAIN_NAMES, "main text")


def _say(rng: random.Random, least: int, most: int) -> str:
    out = []
    for _ in range(rng.randint(least, most)):
        words = ["".join(rng.choices("aeioulnrstdmk", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 22))]
        out.append(" ".join(words).capitalize() + rng.choice("...!?"))
    return " ".join(out)


def _title(rng: random.Random) -> str:
    """A heading: seldom a whole sentence."""
    return _say(rng, 1, 1)[:rng.choice([5, 12, 30, 60, 200])]


def _around(rng: random.Random, kind: str) -> str:
    tags, names, holds = AROUND[kind]
    tag, name = rng.choice(tags), rng.choice(names)
    if holds in ("links", "fields") and rng.random() < 0.2:
        name = "x"  # only what is inside tells
    # An element that says by itself what it is often has no name.
    named = "" if tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else \
        f' {rng.choice(["class", "id"])}="{name}{rng.choice(["", "", "-box", " wide"])}"'
    links = "".join(f'<li><a href="/x">{_say(rng, 1, 1)[:rng.randint(2, 25)]}</a></li>' for _ in range(rng.randint(2, 9)))
    prose = "".join(f"<p>{_say(rng, 1, 4)}</p>" for _ in range(rng.randint(1, 3))) if rng.random() < 0.5 else _say(rng, 1, 4)
    inside = {
        "links": links if tag == "ul" else f"<ul>{links}</ul>",
        "short": rng.choice([f"&copy; {_say(rng, 1, 2)}", f"<ul>{links}</ul>", f"<h1>{_say(rng, 1, 1)[:20]}</h1>", f"<p>{_say(rng, 1, 2)}</p>"]),
        "mixed": f"<h3>{_say(rng, 1, 1)[:20]}</h3>" + rng.choice([f"<ul>{links}</ul>", prose]),
        "prose": prose,
        "fields": f'<label>{_say(rng, 1, 1)[:15]}</label><input name="q"><button>{_say(rng, 1, 1)[:9]}</button>',
        "talk": "".join(f'<{t}><b>{_say(rng, 1, 1)[:9]}</b><p>{_say(rng, 1, 6)}</p></{t}>' for t in [rng.choice(["li", "div", "article"])] * rng.randint(1, 6)),
    }[holds]
    return f"<{tag}{named}>{inside}</{tag}>"


def _block(rng: random.Random) -> str:
    text = MARK + (_say(rng, 1, rng.choice([1, 3, 12])) if rng.random() < 0.8 else _title(rng))
    if rng.random() < 0.2:
        text += f' <a href="/y">{MARK}{_title(rng)}</a> {MARK}{_say(rng, 1, 2)}'
    return rng.choice([f"<p>{text}</p>"] * 8 + [f"<p><b>{text}<br>", f"<p>{text}", f"<h2>{MARK}{_title(rng)}</h2>", f"<ul><li>{text}</li><li>{text}</li></ul>",
                                                f"<blockquote>{text}</blockquote>", f"<pre>{text}</pre>", f"<table><tr><td>{text}</td></tr></table>", f"<div>{text}</div>"])


def sample_page(rng: random.Random) -> str:
    """A page in which ``MARK`` stands before each piece of main text."""
    tag = rng.choice(MAIN_TAGS)
    name = f' class="{rng.choice(MAIN_NAMES)}"' if tag in ("div", "td", "section") and rng.random() < 0.9 or rng.random() < 0.3 else ""
    blocks = [_block(rng) for _ in range(rng.choice([0, 1, 2, 5, 12, 30]))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(0, len(blocks)), _around(rng, rng.choice(["advert", "share", "sidebar", "notice", "form"])))
    title = f"<h1>{MARK}{_title(rng)}</h1>" if rng.random() < 0.9 or not blocks else ""
    main = f"<{tag}{name}>{title}{''.join(blocks)}</{tag}>"
    if tag == "td":
        main = f"<table><tr>{main}</tr></table>"
    before = [_around(rng, k) for k in rng.sample(["menu", "header", "notice", "advert", "form", "sidebar"], rng.randint(0, 4))]
    after = [_around(rng, k) for k in rng.sample(["comments", "footer", "sidebar", "share", "advert", "menu", "form", "notice"], rng.randint(0, 5))]
    body = "".join([*before, main, *after])
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = f'<div class="{rng.choice(["wrapper", "container", "row", "page", "site"])}">{body}</div>'
    return f"<html><head><title>{_say(rng, 1, 1)}</title></head><body>{body}</body></html>"
