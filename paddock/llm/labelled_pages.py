"""A small labelled table of web pages with their main text, made up from usual page parts to train the labeller."""

from __future__ import annotations

import random

#: Elements that hold menus, notices and the like, and parts of the classes, ids and roles that such elements have.
BOILERPLATE_ELEMENTS = "nav footer aside form menu dialog button header".split()
BOILERPLATE_NAMES = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget").split()
CONTENT_NAMES = "article content entry main post story".split()
PLAIN_NAMES = ["wrap", "row", "col-2", "box", "inner", "block"]


def labelled_pages(n: int = 1500, seed: int = 29) -> list[tuple[str, str]]:
    """``n`` made-up pages, each with its main text: the article's blocks, a line each."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]


def words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))


def some_links(rng: random.Random, line: str) -> str:
    """The line as it is, or with its first word or all of it in a link."""
    first, _, rest = line.partition(" ")
    return rng.choice([line] * 6 + [f"<a href=x>{first}</a> {rest}"] * 3 + [f"<a href=x>{line}</a>"])


def boilerplate(rng: random.Random, nested: bool, named: bool = False) -> str:
    """Links, short lines or whole paragraphs that aren't the article.  Where nothing names them, most are links."""
    named = named or rng.random() < 0.8
    element, names = rng.choice(["div", "div", "section", "ul", "p", "p"]), [rng.choice(PLAIN_NAMES)]
    if named and rng.random() < 0.3:
        element = rng.choice([e for e in BOILERPLATE_ELEMENTS if e != "header" or not nested])
    elif named:
        names = [rng.choice(BOILERPLATE_NAMES), *rng.sample([*CONTENT_NAMES, *PLAIN_NAMES], rng.choice((0, 0, 1)))]
        rng.shuffle(names)
    links = rng.random() < (0.3 if named else 1)
    least, most = (1, 4) if links else rng.choice([(1, 8), (8, 25), (25, 80), (25, 80)])
    lines = [words(rng, least, most) for _ in range(1 if element == "p" else rng.randint(1, 6))]
    if links:
        lines = [line if k == 0 and len(lines) > 2 and rng.random() < 0.4 else f"<a href=x>{line}</a>" for k, line in enumerate(lines)]
    else:
        lines = [some_links(rng, line) for line in lines]
    part = "li" if element == "ul" else rng.choice(["p", "li", "div"])
    inner = lines[0] if len(lines) == 1 else "".join(f"<{part}>{line}</{part}>" for line in lines)
    if element not in ("p", "ul") and rng.random() < 0.3:
        inner = f"<h2>{words(rng, 1, 4)}</h2>{inner}"
    return f'<{element} {rng.choice(["class", "id"])}="{"-".join(names)}">{inner}</{element}>'


def labelled_page(rng: random.Random) -> tuple[str, str]:
    kept, article = [words(rng, 2, 10)], []
    if rng.random() < 0.25:  # nothing but a few lines
        kept += [words(rng, 1, 8) for _ in range(rng.randint(0, 3))]
        around, line = rng.choice([("{}", "<p>{}</p>"), ("{}", "<div>{}</div>"), ("<ul>{}</ul>", "<li>{}</li>"), ("<div>{}</div>", "{}<hr>")])
        return around.format("".join(line.format(text) for text in kept)), "\n".join(kept)
    heading = rng.choice(["h1", "h1", "h2"])
    article.append(f"<{heading}>{kept[0]}</{heading}>")
    in_article = rng.random() < 0.5
    if in_article and rng.random() < 0.3:
        article[0] = f"<header>{article[0]}</header>"
    for _ in range(rng.randint(1, 8)):
        around, part = rng.choice([("", "p")] * 5 + [("", "h2"), ("", "div"), ("blockquote", "p"), ("ul", "li"), ("ol", "li"), ("table", "td"), ("section", "p")])
        lines = [words(rng, *rng.choice([(1, 8), (8, 25), (25, 80), (25, 80)])) for _ in range(rng.randint(2, 5) if around else 1)]
        kept += lines
        inner = "".join(f"<{part}>{some_links(rng, line)}</{part}>" for line in lines)
        article.append(f"<{around}>{inner}</{around}>" if around else inner)
        if rng.random() < 0.25:
            article.append(boilerplate(rng, nested=True, named=True))
    if rng.random() < 0.2:
        article.append(boilerplate(rng, nested=True, named=True))
    page = "".join(article)
    if in_article:
        page = f"<article>{page}</article>"
    for _ in range(rng.choice((0, 1, 2, 4, 8))):
        name = "-".join(rng.sample([*CONTENT_NAMES, *PLAIN_NAMES], rng.choice((1, 2, 3))))
        if rng.random() < 0.2:  # beside the article, in what holds it
            page = rng.choice(["{1}{0}", "{0}{1}"]).format(page, boilerplate(rng, nested=True))
        page = rng.choice([f'<div class="{name}">{page}</div>', f'<section id="{name}">{page}</section>', f"<main>{page}</main>"])
    before, after = ("".join(boilerplate(rng, nested=False) for _ in range(rng.randint(0, 3))) for _ in range(2))
    return f"<body>{before}{page}{after}</body>", "\n".join(kept)
