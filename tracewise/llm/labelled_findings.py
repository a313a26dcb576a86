"""Labelled findings from which the secret detector learns.

All of them are made up: random strings in the shapes that credentials have, and
harmless strings that look similar, each within a line of random text.
"""

from __future__ import annotations

import random
import string

HEX, DIGITS, LOWER = "0123456789abcdef", string.digits, string.ascii_lowercase
MIXED = string.ascii_letters + DIGITS
BASE64 = MIXED + "+/"

# Prefixes that services put before their keys, with the letters and length of what follows.
PREFIXED = [("ghp_", MIXED, 36), ("gho_", MIXED, 36), ("sk_live_", MIXED, 24), ("sk-", MIXED, 40),
            ("xoxb-", DIGITS + MIXED, 40), ("glpat-", MIXED, 20), ("AIza", MIXED + "_-", 35), ("npm_", MIXED, 36),
            ("AKIA", string.ascii_uppercase + "234567", 16), ("SG.", MIXED + "_-", 44), ("eyJ", MIXED, 60)]


def _draw(rng: random.Random, letters: str, size: int) -> str:
    return "".join(rng.choices(letters, k=size))


def _word(rng: random.Random, low: int = 1, high: int = 10) -> str:
    return _draw(rng, "eeaaiioottnnssrrlldhcumpgbvfywkxqjz", rng.randrange(low, high))


def secret(rng: random.Random) -> str:
    """A string in the shape of a credential."""
    if rng.random() < 0.4:
        prefix, letters, size = rng.choice(PREFIXED)
        return prefix + _draw(rng, letters, size)
    letters = rng.choice([HEX, MIXED, MIXED, BASE64, BASE64])
    return _draw(rng, letters, rng.randrange(20, 72)) + "=" * (letters is BASE64 and rng.random() < 0.4)


def identifier(rng: random.Random) -> str:
    """A public identifier or checksum in hex, in groups or behind the name of its kind."""
    if rng.random() < 0.8:
        value = "-".join(_draw(rng, HEX, size) for size in (8, 4, 4, 4, 12))
    else:
        value = rng.choice(["md5-", "crc_", "etag-", "rev_", "build-"]) + _draw(rng, HEX, rng.randrange(12, 23))
    return value.upper() if rng.random() < 0.2 else value


def harmless(rng: random.Random) -> str:
    """A long string that is no credential: words, numbers, names, paths, dates, addresses or identifiers."""
    if rng.random() < 0.15:
        return identifier(rng)
    words = [_word(rng, 2, 9) for _ in range(rng.randrange(3, 9))]
    return rng.choice([
        lambda: "".join(words), lambda: "".join(words).capitalize(), lambda: "".join(words).upper(),
        lambda: "_".join(words), lambda: "-".join(words) + str(rng.randrange(99)), lambda: "/".join(words),
        lambda: ".".join(words), lambda: "".join(w.capitalize() for w in words),
        lambda: f"www.{words[0]}.example.com/{words[1]}/{rng.randrange(10 ** 6)}",
        lambda: f"{words[0]}.{rng.randrange(100)}@mail{rng.randrange(9)}.example.com".split("@")[rng.random() < .7]
        + "." + words[1], lambda: _draw(rng, DIGITS, rng.randrange(16, 30)),
        lambda: "4" + _draw(rng, DIGITS, 15), lambda: "".join(words).upper() + rng.choice("=-_"),
        lambda: f"20{rng.randrange(10, 40)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)}_{words[0]}_v{rng.randrange(9)}",
        lambda: rng.choice("=-_./ax0") * rng.randrange(16, 60),
        lambda: f"{words[0]}{rng.randrange(999)}/{words[1]}-{rng.randrange(9)}.{rng.randrange(99)}.tar.gz",
    ])().ljust(16, "e")


def labelled_finding(rng: random.Random) -> tuple[str, int, int, bool]:
    """A text, start and end of a candidate in it, and whether the candidate is a secret."""
    true = rng.random() < 0.5
    value = (secret if true else harmless)(rng)
    before = " ".join(_word(rng) for _ in range(rng.randrange(0, 6)))
    if true and rng.random() < 0.3:
        before += rng.choice([" key: ", " auth ", " Bearer ", "\n-H '", ' "', " credential="])
    before += " " * bool(before)
    after = " " + " ".join(_word(rng) for _ in range(rng.randrange(0, 6)))
    return before + value + after, len(before), len(before) + len(value), true
