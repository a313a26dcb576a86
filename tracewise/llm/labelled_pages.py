"""Pages with labelled blocks, from which the main-text model learns.

The pages are made up: common site layouts with random words. Each block is
known to be part of the article or of what surrounds it.
"""

from __future__ import annotations

import random

# How sites mark what is not the article: tags with class names, and what stands in them.
SURROUNDINGS = {
    "menu": ["nav", "div class=menu", "ul class=nav-list", "div id=navigation", "div class=breadcrumb", "div role=navigation"],
    "header": ["header", "div class=site-header", "div id=masthead", "div class=top-bar"],
    "footer": ["footer", "div class=footer", "div id=site-footer", "div class=copyright"],
    "sidebar": ["aside", "div class=sidebar", "div id=secondary", "div class=widget", "section class=related-posts"],
    "notice": ["div class=cookie-notice", "div class=banner", "div id=consent", "div role=alert", "div class=newsletter"],
    "advert": ["div class=ad", "div class=advert", "div class=sponsored", "div id=ads", "aside class=promo"],
    "form": ["form", "form class=search", "div class=subscribe-form"],
    "comments": ["section class=comments", "div id=comments", "ol class=comment-list", "div class=discussion"],
    "share": ["div class=share", "ul class=social", "div class=author-tags"],
}
ARTICLES = ["article", "main", "div class=content", "div id=main-content", "div class=post-body", "section class=entry",
            "div class=article-text", "td class=text", "div role=main"]


def _tag(opening: str, inside: str) -> str:
    name, _, attribute = opening.partition(" ")
    if attribute:
        key, value = attribute.split("=")
        attribute = f' {key}="{value}"'
    return f"<{name}{attribute}>{inside}</{name}>"


def _words(rng: random.Random, low: int, high: int) -> str:
    made = ["".join(rng.choices("aeinorstldchu", k=rng.randrange(1, 10))) for _ in range(rng.randrange(low, high))]
    return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in made).capitalize()


def _site_names(rng: random.Random) -> str:
    """Class names of an element around a whole page, such as ``site has-sidebar comments-open``."""
    words = [word for kinds in SURROUNDINGS.values() for kind in kinds for word in kind.split("=")[1:]]
    return " ".join([rng.choice(["site", "page", "wrapper", "layout", ""]),
                     *(rng.choice(["has-{}", "with-{}", "no-{}", "{}-open", "{}-left"]).format(rng.choice(words))
                       for _ in range(rng.randrange(4)))]).strip()


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """An HTML page and the texts of the blocks that belong to its article."""
    rng = random.Random(seed)
    article: set[str] = set()

    def prose(low: int, high: int, stop: float = 0.85) -> str:
        text = _words(rng, low, high) + "." * (rng.random() < stop)
        article.add(text)
        return text

    def around(kind: str) -> str:
        link = lambda: f'<a href="/x">{_words(rng, 1, 4)}</a>'
        inside = {
            "menu": lambda: "".join(f"<li>{link()}</li>" for _ in range(rng.randrange(2, 9))),
            "header": lambda: f"<h1>{_words(rng, 1, 4)}</h1>" + link() * rng.randrange(3),
            "footer": lambda: f"&copy; {_words(rng, 2, 25)}" + (f"<p>{link()} | {link()}</p>" if rng.random() < .5 else ""),
            "form": lambda: f"<label>{_words(rng, 1, 5)}</label><input><button>{_words(rng, 1, 3)}</button>",
            "comments": lambda: "".join(f"<p>{_words(rng, 2, 50)}</p>" for _ in range(rng.randrange(1, 6))),
        }.get(kind, lambda: rng.choice([_words(rng, 2, 30), f"<p>{_words(rng, 2, 40)}</p>",
                                        f"<h3>{_words(rng, 1, 4)}</h3><ul><li>{link()}</li><li>{link()}</li></ul>"]))()
        if kind == "menu" and rng.random() < .5:
            inside = f"<ul>{inside}</ul>"
        return _tag(rng.choice(SURROUNDINGS[kind]), inside)

    parts = [_tag(rng.choice(["h1", "h2"]), prose(2, 14, 0.2))]
    for _ in range(rng.randrange(1, 10)):
        draw = rng.random()
        if draw < .72:
            start, end = rng.choice([("<p>", "</p>"), ("<p>", ""), ("<p><b>", "<br>"), ("<p>", "</p>")])
            parts.append(start + prose(*rng.choice([(1, 8), (8, 40), (40, 160)])) + end)
        elif draw < .79:
            parts.append(f"<h2>{prose(1, 8, 0.2)}</h2>")
        elif draw < .86:
            parts.append("<ul>" + "".join(f"<li>{prose(2, 20)}</li>" for _ in range(3)) + "</ul>")
        elif draw < .91:
            parts.append(f"<blockquote>{prose(5, 40)}</blockquote>")
        else:  # within the article, but not of it
            parts.append(around(rng.choice(["advert", "share", "form", "notice"])))
    inner = _tag(rng.choice(ARTICLES), "".join(parts))
    if rng.random() < .3:
        inner = f'<div class="{rng.choice(["wrapper", "page", "container", "layout"])}">{inner}</div>'
    before = [around(k) for k in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < .5]
    after = [around(k) for k in ("share", "comments", "sidebar", "advert", "form", "footer") if rng.random() < .5]
    whole = "".join(before) + inner + "".join(after)
    for _ in range(rng.randrange(3)):  # their names tell what a page has, not what stands in them
        whole = f'<div class="{_site_names(rng)}">{whole}</div>'
    return f'<html><body class="{_site_names(rng)}">{whole}</body></html>', article
