"""Data augmentation that exposes the tagger to PII formats missing from its labelled examples."""

import re
import string
from functools import partial
from random import Random

from skyledger.llm.privacy.spans import Span

# In these templates, # is a placeholder for a digit.
_PII_FORMATS = {
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "### ### ####",
        "## ## ## ## ##",
        "####/#######",
        "+## ## #### ####",
        "+# (###) ###-####",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
}
# Negative examples: dates, times, amounts, versions and reference numbers.
_NON_PII_FORMATS = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "####-##-## ##:##",
    "##:##:##",
    "####-####",
    "#,###,###,###",
    "###.##",
    "#.#########",
    "v#.##.#",
    "####",
    "##",
    "##%",
    "no. #########",
    "###-#-##-######-#",
)
_EMAIL_SEPARATORS = (
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", " (dot) "),
    ("(at)", "."),
    (" @ ", "."),
    ("@", "."),
)
_WORD_SEPARATORS = (" ", " ", " ", " ", "  ", "\n", ". ", ".\n")
_PUNCTUATION = ".,;:!?)>\"'"
_IP_SEPARATORS = ((".", ".", "."), ("[.]", "[.]", "[.]"), (".", ".", "[.]"))
_RESPELT_SHARE = 0.7
_HARMLESS_SHARE = 0.3
_REWORDED_SHARE = 0.6


def augment_example(
    text: str, spans: list[Span], random: Random
) -> tuple[str, list[Span]]:
    """Replace most labelled values with synthetic PII of any kind or non-PII numbers, and update the spans.

    Random words and punctuation are often added around values so the tagger does not overfit to their context.
    """
    output, new_spans, position = "", [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            kind = span.kind
            value = text[span.start : span.end]
            if random.random() < _RESPELT_SHARE:
                kind, value = _generate_synthetic_value(random)
            output = (
                output + text[position : span.start] + _random_filler(random) + value
            )
            position = span.end
            if kind:
                new_spans.append(Span(kind, len(output) - len(value), len(output)))
            output += _random_filler(
                random, random.choice(_PUNCTUATION) * random.choice([0, 0, 1, 2])
            )
    return output + text[position:], new_spans


def _random_word(random: Random, least: int, most: int) -> str:
    return "".join(
        random.choices(string.ascii_lowercase, k=random.randint(least, most))
    )


def _random_filler(random: Random, prefix: str = "") -> str:
    if random.random() >= _REWORDED_SHARE:
        return ""
    words = [prefix, *(_random_word(random, 1, 9) for _ in range(random.randint(0, 6)))]
    return "".join(word + random.choice(_WORD_SEPARATORS) for word in words)


def _generate_synthetic_value(random: Random) -> tuple[str | None, str]:
    word = partial(_random_word, random)
    kind = (
        None
        if random.random() < _HARMLESS_SHARE
        else random.choice(["email", "ip", *_PII_FORMATS])
    )
    if kind == "email":
        at, dot = random.choice(_EMAIL_SEPARATORS)
        user = word(2, 8) + random.choice(
            ["", "", f".{word(2, 7)}", f"{random.choice('._')}{random.randrange(100)}"]
        )
        host = dot.join(word(3, 9) for _ in range(random.choice([1, 1, 2])))
        return kind, user + at + host + dot + random.choice(
            ["com", "org", "net", word(2, 2)]
        )
    if kind == "ip":
        separators = random.choice(_IP_SEPARATORS)
        return kind, "".join(
            f"{random.randrange(random.choice([12, 256, 256]))}{sep}"
            for sep in (*separators, "")
        )
    return kind, re.sub(
        "#",
        lambda _: str(random.randrange(10)),
        random.choice(_PII_FORMATS.get(kind, _NON_PII_FORMATS)),
    )
