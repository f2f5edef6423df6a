"""Labelled web pages, composed from common page parts, to train the main-text model on.

Every page is made up: its words are random letters, so that a model can only learn from the
markup and the shape of the text. The names are those that page templates commonly use.
"""

from __future__ import annotations

import random

# Class, id and role names of parts that hold main text.
MAIN = "article content post entry story body main text page document".split()
# The same for each kind of part that does not.
OTHER = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager links tabs".split(),
    "header": "header masthead topbar banner logo site branding".split(),
    "footer": "footer copyright legal bottom credits colophon imprint".split(),
    "aside": "sidebar aside related widget recommended trending popular more complementary".split(),
    "notice": "cookie consent notice alert popup modal gdpr message warning overlay toast".split(),
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion adsense banner".split(),
    "form": "form search subscribe newsletter login signup register contact".split(),
    "comments": "comments comment discussion replies reply respond responses disqus reviews".split(),
    "share": "share social sharing follow buttons tools meta tags".split(),
}


def _words(rng: random.Random, low: int, high: int) -> str:
    letters = "aeiourstlnmd"
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, 3, 25) + rng.choice(".....!?") for _ in range(rng.randint(1, most)))


def _named(rng: random.Random, tag: str, names: list[str]) -> str:
    attribute = rng.choice(["class", "class", "id", "role"])
    name = rng.choice(names)
    if rng.random() < 0.3:
        name += rng.choice("- _") + rng.choice(["box", "area", "wrap", "inner", "1"])
    return f'<{tag} {attribute}="{name}">'


def _other(rng: random.Random, kind: str) -> str:
    """One part of a page that is not main text."""
    own = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind)
    if own and rng.random() < 0.5:
        opening, tag = f"<{own}>", own
    else:
        tag = rng.choice(["div", "div", "section", own or "div"])
        opening = _named(rng, tag, OTHER[kind])
    if kind in ("nav", "share") or (kind in ("aside", "footer", "header") and rng.random() < 0.5):
        links = "".join(f'<li><a href="#">{_words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 8)))
        inner = f"<ul>{links}</ul>"
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 3)}</label><input><p>{_sentences(rng, 2)}</p><button>{_words(rng, 1, 2)}</button>"
    elif kind == "comments":
        texts = [f"<p>{_sentences(rng, 4)}</p>" for _ in range(rng.randint(1, 6))]
        inner = f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(
            f'<div class="comment"><b>{_words(rng, 1, 2)}</b>{x}</div>' if rng.random() < 0.5 else x for x in texts
        )
    elif kind == "footer":
        inner = f"&copy; {_words(rng, 1, 6)} &middot; {_sentences(rng, 1)}"
    else:
        inner = rng.choice(["{}", "<p>{}</p>"]).format(_sentences(rng, 3))
    return f"{opening}{inner}</{tag}>"


def labelled_pages(n: int = 400, seed: int = 11):
    """Pairs of a page and the set of its main blocks' texts."""
    rng = random.Random(seed)
    for _ in range(n):
        main: set[str] = set()

        def keep(text: str, main=main) -> str:
            main.add(text)
            return text

        story = [f"<h1>{keep(_words(rng, 2, 12) + rng.choice(['', '.']))}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            shape = rng.random()
            if shape < 0.8:
                story.append(f"<p>{keep(_sentences(rng, 8))}</p>")
            elif shape < 0.87:
                story.append(f"<h2>{keep(_words(rng, 1, 8))}</h2>")
            elif shape < 0.92:
                story.append("<ul>" + "".join(f"<li>{keep(_words(rng, 1, 15))}</li>" for _ in range(3)) + "</ul>")
            elif shape < 0.95:
                story.append(f"<blockquote>{keep(_sentences(rng, 2))}</blockquote>")
            elif shape < 0.97:
                story.append(f"<table><tr><td>{keep(_words(rng, 1, 4))}</td></tr></table>")
            else:
                story.append(f"<pre>{keep(_words(rng, 3, 20))}</pre>")
        inside = [_other(rng, k) for k in ("ad", "share", "comments", "aside", "form", "notice") if rng.random() < 0.12]
        for part in inside:
            story.insert(len(story) if "omment" in part[:40] else rng.randint(1, len(story)), part)
        body = "".join(story)
        shape = rng.random()
        if shape < 0.45:
            body = f"<article>{body}</article>"
        elif shape < 0.6:
            body = f"<main>{body}</main>"
        elif shape < 0.9:
            body = _named(rng, "div", MAIN) + body + "</div>"
        before = [_other(rng, k) for k in ("header", "nav", "notice", "ad", "form") if rng.random() < 0.45]
        after = [_other(rng, k) for k in ("comments", "aside", "ad", "share", "notice", "footer") if rng.random() < 0.45]
        rng.shuffle(before)
        yield f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>", main
