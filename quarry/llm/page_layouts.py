"""Pages put together from known parts, from which the extraction of main texts is learnt.

The texts come from real pages; only the layout is drawn at random.  Elements
of the main text carry the attribute ``keep``.
"""

from __future__ import annotations

import random
from html import escape

from quarry.llm.page_tree import PARTS

_ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "notice": "dialog", "form": "form"}
_BEFORE = ("header", "menu", "notice", "advert", "form", "side")
_AFTER = ("footer", "side", "comments", "share", "advert", "form", "notice", "menu")
_INSIDE = ("advert", "share", "side", "notice", "form")


def layout(rng: random.Random, texts: list[str]) -> str:
    """One page with a main text and a random choice of other parts."""
    before = [_part(rng, texts, p) for p in _BEFORE if rng.random() < 0.45]
    after = [_part(rng, texts, p) for p in _AFTER if rng.random() < 0.45]
    rng.shuffle(after)
    body = "".join([*before, _main(rng, texts), *after])
    for _ in range(rng.randrange(3)):
        body = f"<div{rng.choice(['', ' class=page', ' id=wrapper'])}>{body}</div>"
    return f"<html><body>{body}</body></html>"


def _text(rng: random.Random, texts: list[str], most: int) -> str:
    text = rng.choice(texts)
    words = text[: rng.choice([most // 8, most // 2, most])].split(" ")
    return escape(" ".join(words[:-1] or words))


def _named(rng: random.Random, part: str, other: str = "div") -> tuple[str, str]:
    """A start and an end tag that tell the purpose by element, by name, or by both."""
    tag = _ELEMENTS.get(part, other)
    name = rng.choice(PARTS[part].split())
    if tag != other and rng.random() < 0.5:
        return f"<{tag}>", f"</{tag}>"
    tag = rng.choice([tag, other, "section"])
    name = rng.choice([name, f"{name}-box", f"site-{name}", f"{name} wide"])
    return f'<{tag} {rng.choice(["class", "id"])}="{name}">', f"</{tag}>"


def _part(rng: random.Random, texts: list[str], part: str) -> str:
    start, end = _named(rng, part)
    text = lambda most: _text(rng, texts, most)
    links = "".join(f'<li><a href="/{i}">{text(40)}</a></li>' for i in range(rng.randint(1, 12)))
    inner = {
        "menu": [f"<ul>{links}</ul>", "".join(f"<a href=/>{text(30)}</a> " for _ in range(5))],
        "side": [f"<h3>{text(40)}</h3><ul>{links}</ul>", f"<p>{text(300)}</p><a href=/>{text(40)}</a>", text(300)],
        "form": [f"<label>{text(40)}</label><input><p>{text(150)}</p>", f"<p>{text(100)}</p>{text(30)}"],
        "share": [f"<ul>{links}</ul>", f"<a href=/>{text(20)}</a>"],
        "comments": ["".join(f"<div><b>{text(30)}</b><p>{text(600)}</p></div>" for _ in range(rng.randint(1, 6)))],
    }
    return start + rng.choice(inner.get(part, [text(300), f"<p>{text(300)}</p>", f"<div>{text(200)}</div>"])) + end


def _main(rng: random.Random, texts: list[str]) -> str:
    text = lambda most: _text(rng, texts, most)
    blocks = [f"<h{rng.randint(1, 2)} keep>{text(100)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 1, 2, 4, 8, 20])):
        kind = rng.random()
        if kind < 0.8:
            blocks.append(f"<p keep>{text(2000)}" + rng.choice(["</p>", "", f" <a href=/>{text(40)}</a> {text(100)}</p>"]))
        elif kind < 0.87:
            blocks.append("<ul keep>" + "".join(f"<li keep>{text(150)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.93:
            blocks.append(f"<blockquote keep><p keep>{text(500)}</p></blockquote>")
        else:
            blocks.append(f"<h3 keep>{text(60)}</h3><pre keep>{text(400)}</pre>")
    while rng.random() < 0.25:
        blocks.insert(rng.randint(1, len(blocks)), _part(rng, texts, rng.choice(_INSIDE)))
    inner = "".join(blocks)
    kind = rng.random()
    if kind < 0.35:
        return f"<article keep>{inner}</article>"
    if kind < 0.5:
        return f"<main keep>{inner}</main>"
    if kind < 0.85:
        name = rng.choice(PARTS["main"].split())
        return f'<div keep {rng.choice(["class", "id"])}="{name}{rng.choice(["", "-body", " wide"])}">{inner}</div>'
    return f"<div keep>{inner}</div>" if kind < 0.92 else inner
