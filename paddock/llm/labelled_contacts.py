"""A small labelled table of personal data in sentences, made up from formats to train the tagger."""

from __future__ import annotations

import random

#: ``#`` is any digit; the rest stands as it is.  Under "": numbers that are nobody's personal data.
FORMATS = {
    "phone": ["+# (###) ###-####", "(###) ###-####", "###-###-####", "+## ## #### ####", "0## #### ####", "###.###.####",
              "+##-###-#######", "(0##) ########", "6## ### ###", "9## ## ## ##"],
    "card": ["#### #### #### ####", "################", "####-####-####-####", "#### ###### #####", "####.####.####.####"],
    "ip": ["##.###.##.###", "###.#.#.##", "10.#.##.#", "192.168.#.##"],
    "email": ["ann.lee@example.com", "j##@mail.example.org", "jörg@müller.example", "x_y@host#.example.net", "no-reply@shop.example"],
    "": ["####-##-##", "##:##", "#,###.##", "####", "#.#.#", "##%", "$##.##", "######", "##/##/####", "#####-##", "########", "(####)",
         "##th", "### ###", "#", "##", "§##", "v#.##", "#:##:##", "####-####", "#.#", "@home", "B#", "###,###,###", "## ###"],
}
CUES = {
    "phone": ["call", "phone", "tel", "mobile", "at", "on", "or"], "card": ["card", "paid", "number", "visa", "with"],
    "ip": ["host", "ip", "from", "server", "address"], "email": ["mail", "write", "contact", "to", "from"],
    "": ["in", "on", "about", "page", "order", "of", "at", "from", "number", "with", "the"],
}


def labelled_texts(n: int = 600, seed: int = 17) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``n`` made-up texts, each with its spans of personal data: kind, start and end."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        text, spans = rng.choice(["Please", "They said that", "", "It was"]), []
        for _ in range(rng.choice((1, 1, 2))):
            kind = rng.choice(("phone", "card", "ip", "email", "", "", "", ""))
            value = "".join(rng.choice("0123456789") if c == "#" else c for c in rng.choice(FORMATS[kind]))
            text = f"{text} {rng.choice([rng.choice(CUES[kind]), 'words'])} ".lstrip()
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", "", ".", ","]) + rng.choice([" again", " and so on", ""])
        rows.append((text, spans))
    return rows
