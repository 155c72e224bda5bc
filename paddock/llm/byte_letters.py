"""How the vocabularies of byte-level tokenizers spell bytes."""


def byte_letters() -> dict[str, int]:
    """The letter for every byte: itself if it can be seen, else one from U+0100 on, in turn."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return dict(zip(map(chr, [*seen, *range(0x100, 0x200)]), [*seen, *(x for x in range(256) if x not in seen)]))
