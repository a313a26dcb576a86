"""Labelled texts from which the personal-data detector learns.

All of them are made up: random words and names, numbers without owners. People and
numbers are introduced by a word that gives them away, then named again without one.
"""

from __future__ import annotations

import random

# Words before a person's name, and before a phone or account number, in four languages.
BEFORE_NAMES = """Mr Mr. Mrs Mrs. Ms Ms. Miss Dr Dr. Prof. Dear Hello Regards, Sincerely, Name: name: Contact: contact
 Patient: Customer: Author: Signed, Herr Herrn Frau Liebe Lieber Kontakt: Patientin: Kundin: M. Mme Monsieur Madame
 Cher Chère Nom: nom: Bonjour Señor Señora Sr. Sra. Don Doña Estimado Estimada Nombre: nombre: Hola""".split()
BEFORE_NUMBERS = """phone phone: Phone: tel tel. Tel. Tel: tel: mobile mobile: Mobile: cell call Call fax Fax: account account:
 Account: Telefon Telefon: telefonisch Handy Handy: Konto Konto: Kontonummer Ruf: téléphone téléphone: Téléphone: portable
 compte compte: appelez teléfono teléfono: Teléfono: móvil móvil: cuenta cuenta: llame""".split()
SYLLABLES = """an the er on re he in ed nd ha at en es of or ti hi st ly ble ing tion ouv eau aux que lle ien erie sch ein ich
 ung gen ach los ado ción eza aña oro ía mar kel bro vin dal""".split()


def _word(rng: random.Random, least: int = 1) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randrange(least, 5)))


def _number(rng: random.Random, digits: str) -> str:
    """Digits in one of the ways in which numbers are grouped."""
    cut = rng.randrange(2, 5)
    return rng.choice([digits, f"{digits[:cut]} {digits[cut:]}", f"{digits[:cut]}-{digits[cut:]}",
                       f"{digits[:cut]}/{digits[cut:]}", f"{digits[:3]}-{digits[3:6]}-{digits[6:]}",
                       f"{digits[:3]} {digits[3:6]} {digits[6:]}"])


def labelled_text(rng: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """A text and the personal data in it: start, end and ``name`` or ``number``."""
    people = [[_word(rng, 2).capitalize() for _ in range(rng.randrange(1, 4))] for _ in range(rng.randrange(0, 3))]
    numbers = ["".join(rng.choices("0123456789", k=rng.randrange(7, 14))) for _ in range(rng.randrange(0, 3))]
    things = [_word(rng).capitalize() for _ in range(rng.randrange(1, 6))]  # nouns, places, brands
    codes = ["".join(rng.choices("0123456789", k=rng.randrange(5, 20))) for _ in range(rng.randrange(0, 3))]
    text, found, known = "", [], set()
    litter = rng.choice(["&&&", "***", "###", "%%%", "!!", "..."]) if rng.random() < 0.15 else ""

    def add(piece: str, kind: str | None = None) -> None:
        nonlocal text
        text += " " * (text[-1:] not in ("", "\n")) + piece
        if kind:
            found.append((len(text) - len(piece), len(text), kind))

    for _ in range(rng.randrange(3, 14)):
        first = True
        for _ in range(rng.randrange(3, 16)):
            draw = rng.random()
            if draw < 0.07 and people:
                person = rng.randrange(len(people))
                if person not in known or rng.random() < 0.2:
                    add(rng.choice(BEFORE_NAMES))
                again = person in known and rng.random() < 0.5
                add(" ".join(people[person][-1:] if again else people[person]), "name")
                known.add(person)
            elif draw < 0.12 and numbers:
                number = rng.randrange(len(numbers))
                if -number - 1 not in known and rng.random() < 0.4:  # a form that the patterns find
                    add(f"+{rng.randrange(1, 60)} {numbers[number]}", "number")
                else:
                    if -number - 1 not in known or rng.random() < 0.2:
                        add(rng.choice(BEFORE_NUMBERS))
                    add(_number(rng, numbers[number]), "number")
                known.add(-number - 1)
            elif draw < 0.2:
                add(rng.choice(things))
            elif draw < 0.24 and codes:
                add(_number(rng, rng.choice(codes)))
            else:
                word = _word(rng)
                add(word.capitalize() if first else word)
            text += "," * (rng.random() < 0.08)
            if litter and rng.random() < 0.5:
                text += litter
            first = False
        text += rng.choice([".", ".", ".", "!", "?", ".\n", "\n"])
    if rng.random() < 0.15:  # shouted or repeated words, which name nobody
        words = [_word(rng) for _ in range(rng.randrange(2, 12))]
        add(rng.choice([" ".join(words).upper(), " ".join([words[0].capitalize()] * 12)]))
    return text, found
