"""Synthetic labelled snippets for training the span model when no annotated data is available.

All examples are generated from templates: PII in common formats, plus hard negatives that only resemble PII.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from starload.llm.pii_features import SECRET_NAMES, TITLES
from starload.llm.pii_names import GIVEN_NAMES, PARTICLES
from starload.llm.pii_patterns import Span, passes_luhn

# Template syntax: "#" is a digit, "%" a lower-case hex digit, "^" an upper-case letter or digit, and "*" any letter
# or digit. Fields in braces are filled by `_sample_field_value`. Double angle brackets delimit the PII span.
_PII_TEMPLATES = {
    "email": (
        "«{mailbox}@{host}»",
        "<«{mailbox}@{host}»>",
        "«{mailbox} @ {host}»",
        "«{mailbox} [at] {word} [dot] {top}»",
        "«{mailbox}(at){host}»",
        "«{mailbox} (at) {word} (dot) {top}»",
        "«{mailbox}[at]{host}»",
        "«{mailbox} at {word} dot {top}»",
        "«{word} at {word} dot {top}»",
        "«{spelled_address}»",
    ),
    "ip": ("«{byte}.{byte}.{byte}.{byte}»",) * 3
    + ("«2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%»",),
    "card": ("«{card}»",),
    "phone": (
        "«+1 (###) ###-####»",
        "«+1-###-###-####»",
        "«+## ## #### ####»",
        "«+## # ## ## ## ##»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "{call} «0# ## ## ## ##»",
        "{call} «0### #######»",
    ),
    "ssn": ("«###-##-####»", "SSN: «###-##-####»"),
    "secret": (
        "{secret}=«{credential}»",
        '{secret} = "«{credential}»"',
        "{secret}: «{credential}»",
        "{secret}='«{credential}»'",
        '"{secret}": "«{credential}»"',
        "{secret} = «{credential}»",
        f"«AKIA{'^' * 16}»",
        f"«AKIA{'{capital}' * 16}»",
        f"«ghp_{'*' * 36}»",
        f"«sk-{'*' * 32}»",
        "{secret}=«{letters}»",
        '{secret} = "«{letters}»"',
        "{setting}: «{letters}»",
    ),
    "name": (
        "{title}. «{Word} {Word}»",
        "{title}. «{Word}» {word}",
        "{title} «{Word} {Word}»",
        "{title} «{Word}»,",
        "«{Given} {Word}»",
        "{common} «{Given} {Word}»",
        "«{long_name}»",
        "«{long_name}» {word}",
        "{greeting} «{Given}»,",
        "{greeting} «{Word} {Word}»",
        "{introduction} «{Word} {Word}»",
        "«{Word} {Word}» {speaks}",
    ),
}
_NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "########",
    "#.#",
    "#.##",
    "##{percent}",
    "$#,###.##",
    "#,###,###",
    "(####)",
    "[##]",
    "+#",
    "+##.#",
    "# + # = ##",
    "## ## ## ## ##",
    "### ### ###",
    "####-####",
    "###-###",
    "{word}#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "ISBN 978-#-####-####-#",
    "{Word} ##",
    "version #.#.#",
    "v#.##.#",
    "Version #.#",
    "{byte}.{byte}.{byte}",
    "{byte}.{byte}.{byte}.{byte}.{byte}",
    "{large}.{byte}.{byte}.{byte}",
    "{byte}.{large}.{byte}.{large}",
    "{byte}.{byte}.{large}.{byte}",
    "{not_card}",
    "{not_card}",
    "{not_card}",
    "%" * 8,
    "%" * 32,
    "%" * 40,
    "^" * 6,
    "^" * 20,
    "@{word}",
    "## @ $#.##",
    "(at {word})",
    "{title} {word}",
    "{title}, {word}",
    "{secret} {word}",
    "{secret}, {word}",
    "{secret} ##",
    "{secret}. {Word}",
    "{secret}. {Word} {Word}",
    "{Secret} {Word}",
    "{Secret} {Word} {Word}",
    "{Word} {Word}",
    "the {Word} {Word}",
    "{Word} {Word} {Word}",
    "{common} {Word} {Word} {common}",
    "{word} at the dot {common}",
    "at {common} {word} dot {word}",
    "dot {top}",
)
_FILLER_WEIGHTS = {
    "{word} ": 4,
    "{common} ": 4,
    "{Word} ": 2,
    "{word}, ": 1,
    "{word}. ": 1,
    "{word}: ": 1,
}
_COMMON_WORDS = "the of and to in is for on at with by from a was or call me see de la und el".split()
_CARD_TEMPLATES = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
    "#" * 13,
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield deterministic ``(text, spans)`` examples, each with one or two filled templates among filler words."""
    rng = Random(seed)
    pii_templates = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    pii_templates += [("card", "«{card}»")] * 2
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind, template = (
                rng.choice(pii_templates)
                if rng.random() < 0.55
                else (None, rng.choice(_NON_PII_TEMPLATES))
            )
            filled = _fill_template(template, rng)
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(text) + filled.index("«"),
                        len(text) + filled.index("»") - 1,
                    )
                )
            text += re.sub("[«»]", "", filled) + rng.choice(
                [" ", " ", " ", ", ", ". ", "; ", "! ", ") "]
            )
        yield (text + _generate_filler(rng)).rstrip(), spans


def _generate_filler(rng: Random) -> str:
    templates = rng.choices(
        list(_FILLER_WEIGHTS), list(_FILLER_WEIGHTS.values()), k=rng.randint(0, 3)
    )
    return _fill_template("".join(templates), rng)


def _fill_template(template: str, rng: Random) -> str:
    return re.sub(
        r"[#%^*]|\{\w+\}",
        lambda match: _sample_field_value(match[0].strip("{}"), rng),
        template,
    )


def _sample_field_value(field: str, rng: Random) -> str:
    match field:
        case "#":
            return rng.choice(string.digits)
        case "%":
            return rng.choice(string.hexdigits[:16])
        case "^":
            return rng.choice(string.ascii_uppercase + string.digits)
        case "capital":
            return rng.choice(string.ascii_uppercase)
        case "letter":
            return rng.choice(string.ascii_letters)
        case "*":
            return rng.choice(string.ascii_letters + string.digits)
        case "percent":
            return "%"
        case "word" | "Word":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
            return word.title() if field == "Word" else word
        case "common":
            return rng.choice(_COMMON_WORDS)
        case "byte":
            return str(
                rng.choice(
                    [rng.randint(0, 255), rng.randint(0, 255), rng.randint(0, 12)]
                )
            )
        case "large":
            return str(rng.randint(256, 1500))
        case "card" | "not_card":
            template = rng.choice(_CARD_TEMPLATES)
            while passes_luhn(
                re.sub(r"\D", "", number := _fill_template(template, rng))
            ) != (field == "card"):
                continue
            return number
        case "title":
            return rng.choice(TITLES).title()
        case "Given":
            return rng.choice(GIVEN_NAMES).title()
        case "Secret":
            return rng.choice(SECRET_NAMES).title()
        case "secret":
            return rng.choice([*SECRET_NAMES, "api_key", "access_token"])
    templates_by_field = {
        "mailbox": (
            "{word}",
            "{word}",
            "{word}.{word}",
            "{word}.##",
            "{word}##",
            "{word}_{word}",
        ),
        "host": (
            "{word}.{top}",
            "{word}.{top}",
            "{word}.{word}.{top}",
            "{word}#.{word}.{top}",
        ),
        "top": ("com", "org", "net", "example"),
        "call": ("tel", "Tel.", "phone:", "fax", "mobile:"),
        "credential": (
            "%" * 18,
            "%" * 32,
            "%" * 40,
            "#" + "*" * 11,
            "*" * 23 + "#",
            "{word}###",
            "{Word}####",
        ),
        "letters": ("{word}{word}", "{letter}" * 20),
        "setting": [f"{{word}}_{name}" for name in SECRET_NAMES],
        "spelled_address": (
            "{word} dot {word} at {word} dot {top}",
            "{word} at {word} dot {word} dot {top}",
            "{word} AT {word} DOT {top}",
        ),
        "long_name": (
            "{Given} {Given} {Word}",
            "{Given} {capital}. {Word}",
            "{Given} {Word}-{Word}",
            "{Given}-{Given} {Word}",
            "{Given} {particle} {Word}",
            "{Given} O'{Word}",
            "{Given} Mc{Word}",
        ),
        "particle": PARTICLES,
        "greeting": ("Dear", "Hello", "Regards,"),
        "introduction": ("my name is", "I am", "written by", "signed by"),
        "speaks": ("said", "says", "wrote"),
    }
    return _fill_template(rng.choice(templates_by_field[field]), rng)
