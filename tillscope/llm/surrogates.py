"""Synthetic training examples for the PII tagger, for use when no annotated data is available.

Synthetic names, numbers and secrets are inserted into real corpus text. Each entity appears once
with a context cue and otherwise without one, while hard negatives (non-PII look-alikes) never get a
PII cue. A mention without a cue can therefore be distinguished from a hard negative only through
the skip edges.
"""

import random
import re
import string
from typing import NamedTuple

from tillscope.llm.patterns import Span

# Label for spans that may or may not be PII.
UNKNOWN = "unknown"

# Common given names, which indicate a person without any other cue.
GIVEN_NAMES = """
    Ahmed Aisha Alice Amy Barbara Carlos Carmen Claire Daniel David Elizabeth Emily Emma Fatima
    Francisco Hugo Ivan James Jean Jennifer Jessica John José Juan Julia Jürgen Karl Kevin Klaus
    Laura Linda Lucas Luis Marco Maria Marie Mark Mary Michael Mohammed Monika Olga Omar Patricia
    Paul Peter Pierre Priya Richard Robert Sarah Sofia Sophie Susan Thomas Wei William Yuki
""".split()

# Honorifics and context phrases that introduce a value, in English, German, French and Spanish.
TITLES = "Mr. Mrs. Ms. Dr. Prof. Mr Dr Miss Dear Herr Frau Monsieur Madame Señor Sr. Sra.".split()
_CONTEXT_TEMPLATES = {
    "name": (
        *(title + " {}" for title in TITLES),
        *("Name: {}", "Author: {}", "signed by {}", "Regards,\n{}"),
        *("my name is {}", "ich heiße {}", "je m'appelle {}", "me llamo {}"),
    ),
    "secret": (
        *(
            'token = "{}"',
            "token: {}",
            "token={}",
            'api_key = "{}"',
            "api_key={}",
            "API key: {}",
        ),
        *('secret = "{}"', "secret={}", 'password = "{}"', "password: {}", "Bearer {}"),
    ),
    "phone": (
        "Tel. {}",
        "Tel: {}",
        "phone: {}",
        "call {}",
        "mobile {}",
        "Telefon {}",
        "fax {}",
    ),
    "card": ("card {}", "Visa {}", "{}", "{}"),
    "email": ("write to {}", "{}"),
}

# Formats for PII values and hard negatives: # is a placeholder for a digit and ~ for a word.
_VALUE_FORMATS = {
    "phone": (
        "###-###-####",
        "###.###.####",
        "0## #######",
        "0# ## ## ## ##",
        "### ### ###",
    ),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "email": ("~ at ~ dot com", "~ [at] ~ [dot] org", "~(at)~.net", "~ (at) ~.com"),
    "no email": (
        "~ at ~",
        "~ at ~ at ~",
        "at ~ at",
        "~ at at ~",
        "~.~",
        "~ at ~.~",
        "~.com",
    ),
    "no number": (
        *(
            "19##",
            "20##-##-##",
            "##.##.20##",
            "##:##",
            "#,###,###",
            "###.##",
            "version #.#.#",
            "#",
        ),
        *(
            "##",
            "###",
            "####",
            "order #######",
            "pages ###-###",
            "ISBN 978##########",
            "9##.#.#.#",
        ),
    ),
}
_CHECKSUM_TEMPLATES = ("commit {}", "sha1 {}", "checksum: {}", 'id = "{}"', "{}")


class Example(NamedTuple):
    text: str
    spans: list[Span]


def _random_word(rng: random.Random) -> str:
    syllables = zip(rng.choices("bcdfghklmnprstvwz", k=4), rng.choices("aeiou", k=4))
    return "".join(map("".join, syllables))[: rng.randint(5, 8)]


def _random_formatted_value(rng: random.Random, kind: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_word(rng),
    }
    return re.sub(
        "[#~]", lambda match: generators[match[0]](), rng.choice(_VALUE_FORMATS[kind])
    )


def _random_key(rng: random.Random) -> str:
    hex_digits = string.digits + "abcdef"
    alphabet = rng.choice(
        [hex_digits, hex_digits.upper(), string.ascii_letters + string.digits]
    )
    return "".join(rng.choices(alphabet, k=rng.choice([12, 24, 32, 40, 40, 64])))


def _random_access_key(rng: random.Random) -> str:
    """Generate a cloud-style access key (20 uppercase letters and digits), which needs no cue."""
    body = rng.choices(string.ascii_uppercase + string.digits, k=15)
    return "".join(
        [*rng.choices(string.ascii_uppercase, k=4), *body, rng.choice(string.digits)]
    )


def _generate_repeat_mentions(rng: random.Random, name_parts: list[str]) -> list[str]:
    variants = [
        *name_parts,
        *name_parts,
        " ".join(name_parts),
        name_parts[-1].upper(),
        name_parts[-1] + "s",
    ]
    return rng.choices(variants, k=rng.choice([0, 1, 1, 2, 3, 8]))


def _generate_entity(rng: random.Random) -> list[tuple[str, str, str | None]]:
    """Generate one entity's mentions as (template, value, label). Negatives have the label None."""
    kind = rng.choice(["name", "name", "name", *_CONTEXT_TEMPLATES])
    is_pii = rng.random() < 0.5
    template = rng.choice(_CONTEXT_TEMPLATES[kind]) if is_pii else "{}"
    if kind == "name":
        name_parts = [_random_word(rng).capitalize() for _ in range(rng.randint(1, 2))]
        if is_pii and rng.random() < 0.4:
            name_parts = [rng.choice(GIVEN_NAMES), name_parts[0]]
            template = rng.choice([template, "{}", "{}"])
        value, repeat_mentions = " ".join(name_parts), _generate_repeat_mentions(
            rng, name_parts
        )
        if not is_pii and rng.random() < 0.15:
            # Repeat a negative so the tagger does not learn that frequency alone indicates a name.
            return [
                (_random_word(rng) + " {} " + _random_word(rng), name_parts[0], None)
            ] * 12
    else:
        negative_kind = "no email" if kind == "email" else "no number"
        value = (
            _random_key(rng)
            if kind == "secret"
            else _random_formatted_value(rng, kind if is_pii else negative_kind)
        )
        if kind == "secret" and not is_pii:
            template = rng.choice(_CHECKSUM_TEMPLATES)
        elif kind == "secret" and rng.random() < 0.25:
            template, value = "{}", _random_access_key(rng)
        repeat_mentions = [value] * rng.choice([0, 0, 1, 2])
    label = kind if is_pii else None
    neutral_templates = [
        "{}",
        "{}",
        _random_word(rng) + ". {}",
        _random_word(rng) + " {} " + _random_word(rng),
    ]
    return [
        (template, value, label),
        *(
            (rng.choice(neutral_templates), mention, label)
            for mention in repeat_mentions
        ),
    ]


def inject_surrogates(
    source_text: str, rng: random.Random, entities: int = 24
) -> Example:
    """Insert synthetic mentions between words. Numbers already in the text are labelled unknown."""
    mentions = [mention for _ in range(entities) for mention in _generate_entity(rng)]
    rng.shuffle(mentions)
    boundaries = [
        0,
        *(match.end() for match in re.finditer(r"(?<![\d)])\s(?![\d(])", source_text)),
    ]
    insert_offsets = sorted(rng.choices(boundaries, k=len(mentions)))
    text, spans = "", []
    for start, stop in zip([0, *insert_offsets], [*insert_offsets, len(source_text)]):
        for number in re.finditer(r"\d+", source_text[start:stop]):
            spans.append(
                Span(UNKNOWN, len(text) + number.start(), len(text) + number.end())
            )
        text += source_text[start:stop] or f"{_random_word(rng)} "
        if mentions:
            template, value, label = mentions.pop()
            if label:
                span_start = len(text) + template.index("{}")
                spans.append(Span(label, span_start, span_start + len(value)))
            text += template.format(value) + rng.choice(
                [" ", " ", " ", ", ", ". ", "\n"]
            )
    return Example(text, spans)
