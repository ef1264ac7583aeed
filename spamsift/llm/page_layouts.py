"""Labelled pages to fit a main-text model on where there are no annotated ones.

Each page is a layout as they are common on the web, filled with invented words.
The attribute ``data-main`` says of an element whether its text belongs to the
main text; what lies below takes it over.
"""

from __future__ import annotations

from random import Random

#: Elements and names that main text is put in, and those that frame a page without saying anything about its parts.
MAIN = (("article", "main"), ("div", "section", "td"),
        "content article post entry story text body main blog-post post-content entry-content article-body story-text".split())
FRAMES = "page wrapper container row column inner site layout outer center".split()
#: What surrounds a main text: elements whose meaning is clear, others, and names.
PARTS = {
    "menu": (("nav", "menu"), ("div", "ul", "section"), "nav menu navbar navigation breadcrumbs topnav site-links skip pagination pager".split()),
    "header": (("header",), ("div", "section"), "header masthead branding logo site-title topbar hero-links".split()),
    "footer": (("footer",), ("div", "section", "p"), "footer copyright legal colophon bottom imprint site-info".split()),
    "sidebar": (("aside",), ("div", "section", "td"), "sidebar widget related recommended popular trending read-more side rail teaser author-box".split()),
    "notice": (("dialog",), ("div", "section", "p"), "cookie consent notice banner alert gdpr popup modal overlay disclaimer privacy warning message".split()),
    "advert": ((), ("div", "aside", "section", "p"), "ad ads advert advertisement sponsor sponsored promo promotion adsense commercial offer".split()),
    "form": (("form", "fieldset"), ("div", "section"), "newsletter signup subscribe login search contact register poll survey".split()),
    "comments": ((), ("section", "div", "ol", "aside"), "comments comment-list discussion replies responses disqus reader-comments feedback reviews".split()),
    "share": ((), ("div", "ul", "p"), "share social follow tags sharing toolbar like buttons print".split()),
}
INSIDE = ("advert", "share", "form", "sidebar", "comments", "notice")


#: Invented words; only their lengths matter.
WORDS = ["etaoinshrdlu"[i % 12:] + "cmfwypvbgk"[:i % 11] for i in range(132)] + ["a", "of", "the", "and", "to"] * 8


def _words(draw: Random, most: int) -> str:
    text = " ".join(draw.choices(WORDS, k=max(1, int(most * draw.random() ** 2))))
    return text.capitalize() + draw.choice([".", ".", ".", "?", "", ", and more."])


def _links(draw: Random, most: int, tag: str = "li") -> str:
    ends = (f"<{tag}>", f"</{tag}>") if tag else ("", " | ")
    return "".join(f'{ends[0]}<a href="/{i}">{_words(draw, 5)}</a>{ends[1]}' for i in range(draw.randint(1, most)))


def _prose(draw: Random, most: int = 8) -> str:
    """Paragraphs and what else a text has: headings, lists, quotes, tables and captions, not all of them closed."""
    blocks = []
    for _ in range(draw.randint(1, most)):
        kind = draw.choices(("p", "open", "br", "h2", "ul", "quote", "table", "figure", "link"), (16, 3, 2, 2, 2, 1, 1, 1, 2))[0]
        text = _words(draw, draw.choice((3, 30, 120)))
        blocks.append({
            "p": f"<p>{text}</p>", "open": f"<p><b>{text}<br>", "br": f"{text}<br><br>{_words(draw, 60)}<br>",
            "h2": f"<h2>{_words(draw, 6)}</h2>", "quote": f"<blockquote>{text}</blockquote>",
            "ul": f"<ul>{''.join(f'<li>{_words(draw, 20)}</li>' for _ in range(draw.randint(1, 5)))}</ul>",
            "table": f"<table><tr><th>{_words(draw, 2)}</th><td>{_words(draw, 4)}</td></tr></table>",
            "figure": f"<figure><img src=x><figcaption>{_words(draw, 12)}</figcaption></figure>",
            "link": f'<p>{text} <a href="/x">{_words(draw, 4)}</a> {text}</p>'}[kind])
    return "".join(blocks)


def _part(draw: Random, kind: str) -> str:
    clear, others, names = PARTS[kind]
    tag = draw.choice(clear if clear and draw.random() < 0.5 else others)
    named = tag not in clear or draw.random() < 0.4
    marks = f' {draw.choice(("class", "class", "id"))}="{draw.choice(names)}"' if named else ""
    line, link_tag = _words(draw, 25), "li" if tag in ("ul", "menu") else draw.choice(("li", "", "p", "div"))
    if tag == "p":
        inside = line  # a paragraph ends where another block begins
    elif kind == "comments":
        inside = f"<h3>{_words(draw, 3)}</h3>" + "".join(
            f'<{t} class="{draw.choice(("comment", "reply", "item"))}"><b>{_words(draw, 2)}</b><p>{_words(draw, 60)}</p></{t}>'
            for t in draw.choices(("div", "li", "article"), k=draw.randint(1, 5)))
    elif kind == "form":
        inside = f"<label>{_words(draw, 4)}</label><input name=q><button>{_words(draw, 2)}</button>" + draw.choice(("", f"<p>{line}</p>"))
    elif kind in ("menu", "share"):
        inside = ("<ul>{}</ul>" if link_tag == "li" and tag not in ("ul", "menu") else "{}").format(_links(draw, 8, link_tag))
    else:
        inside = draw.choice((line, line, f"<p>{line}</p>", f"<h3>{_words(draw, 4)}</h3><ul>{_links(draw, 6)}</ul>",
                              f"&copy; {line}", f"{line} <button>{_words(draw, 2)}</button>", f"<div><p>{line}</p><p>{_words(draw, 25)}</p></div>"))
    return f'<{tag}{marks} data-main="no">{inside}</{tag}>'


def _framed(draw: Random, inside: str) -> str:
    return f'<div {draw.choice(("class", "id"))}="{draw.choice(FRAMES)}">{inside}</div>' if draw.random() < 0.3 else inside


def labelled_page(draw: Random) -> str:
    """One page; about one in twenty has nothing but its text."""
    title, text = f"<h1>{_words(draw, 12)}</h1>" if draw.random() < 0.8 else "", _prose(draw, draw.choice((3, 8, 8, 15, 80)))
    if draw.random() < 0.05:
        return f'<html><body data-main="yes">{title}{text}</body></html>'
    for kind in draw.sample(INSIDE, draw.choice((0, 0, 0, 1, 2))):
        text += _part(draw, kind) + (_prose(draw, 3) if kind != "comments" else "")
    clear, others, names = MAIN
    tag = draw.choice(clear if draw.random() < 0.5 else others)
    name = f' class="{draw.choice(names)}"' if tag not in clear or draw.random() < 0.3 else ""
    body = _framed(draw, f'<{tag}{name} data-main="yes">{_framed(draw, title + text)}</{tag}>')
    before = [kind for kind in ("notice", "header", "menu", "advert", "form", "sidebar") if draw.random() < 0.4]
    after = [kind for kind in ("share", "advert", "comments", "sidebar", "form", "menu", "notice", "footer") if draw.random() < 0.4]
    page = "".join(_part(draw, kind) for kind in before) + body + "".join(_part(draw, kind) for kind in after)
    return f"<html><head><title>{_words(draw, 8)}</title></head><body>{_framed(draw, page)}</body></html>"


def labelled_pages(count: int = 800, seed: int = 42) -> list[str]:
    """``count`` labelled pages, the same ones for the same seed."""
    draw = Random(seed)
    return [labelled_page(draw) for _ in range(count)]
