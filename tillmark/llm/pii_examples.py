"""A small labelled dataset for bootstrapping the PII tagger. All values are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.shape_tagger import CUE_WORDS

# Templates for each PII kind, with the PII span delimited by pipes. 9 is a digit, % an uppercase letter,
# & a hex digit and * an uppercase letter or digit. A name in braces expands to a word from the matching
# CUE_WORDS entry, or a random word if there is none, in the same case as the name.
TEMPLATES = {
    "name": [
        "{Title}. |{Word}|",
        "{Title} |{Word}|",
        "{Title}. |{Word} {Word}|",
        "{Title} |{Word} {Word}|",
        "{Naming}: |{Word} {Word}|",
        "{naming} |{Word} {Word}|,",
    ],
    "address": [
        "|9 {Word} {Street}|",
        "|99 {Word} {Street}|",
        "|999 {Word} {Word} {Street}|",
        "|9999 {Word} {Street}|",
    ],
    "tel": [
        "|(999) 999-9999|",
        "|999-999-9999|",
        "{calling} |999-9999|",
        "{Calling}: |999 9999 9999|",
    ],
    "mailbox": [
        "|{word} {at} {word} {dot} {word}|",
        "|{word}.{word} {at} {word}.{word}|",
    ],
    "ssn": ["|999-99-9999|", "SSN: |999-99-9999|"],
    "iban": [
        "|%%99 9999 9999 9999 9999 99|",
        "IBAN: |%%99 %%%% 9999 9999 9999 99|",
        "|%%99999999999999999999|",
    ],
    "secret": [
        "{secret}=|" + "&" * 18 + "|",
        '{secret} = "|' + "&" * 40 + '|"',
        "{Secret}: |{Word}99{word}|",
        "|%%%%" + "*" * 8 + "9" + "*" * 7 + "|",
    ],
}
# Templates for text that resembles PII but should not be tagged.
HARD_NEGATIVES = [
    *(
        "9",
        "99",
        "999",
        "9999",
        "9.9",
        "9.99.9",
        "9999-99-99",
        "9999-9999",
        "99:99",
        "$99.99",
        "(9999)",
        "999 999",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "99 {Word} {Word}",
        "{Word}9",
        "{word}.{word}",
        "{word}-{word}",
    ),
    *(
        "%%%",
        "%% %%-%% 9.9",
        "{WORD} {WORD} {WORD}",
        "{WORD}{WORD}{WORD}",
        "{word}{word}{word}",
        "{word}###",
    ),
    *(
        "{word}=9",
        "{word} = {Word}9",
        '{word} = "{word}"',
        "{word} = {word}.{Word}({word})",
        "{word}_{word}[9] @",
    ),
    *(
        "{Word} " * 12 + "{word}",
        "{Word}. " * 6 + "{Word}",
        "{WORD}9: %9, {Word}",
        "9 9 99 999 9 99 9999 99",
    ),
    *(
        '{calling} "{word}.__{word}__()"',
        '{naming}, {word})". {Word}',
        '"{WORD}_{WORD}_{Word}"',
    ),
    *(
        "{secret}",
        "{street}",
        "{calling}",
        "{naming}",
        "{Naming}",
        "{secret}. {Word}",
        "{word} " + "&" * 40,
    ),
]

_ALPHABETS = {
    "9": digits,
    "%": ascii_uppercase,
    "&": digits + "abcdef",
    "*": ascii_uppercase + digits,
}
_FILLER_WORDS = (
    ["{word}"] * 6 + ["{Word}"] * 4 + ["{WORD}", "{Word}{word}", "{word}{word}"]
)
_FILLER_GAPS = [" "] * 12 + [", ", ". ", ". ", ".\n", "\n", ": ", "! ", "### ", ".$$$ "]


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[placeholder[0]])
        name = placeholder[1]
        random_word = "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 9)))
        word = rng.choice(CUE_WORDS.get(name.lower(), random_word).split())
        return (
            word.upper()
            if name.isupper()
            else word.capitalize() if name.istitle() else word
        )

    return re.sub(r"[9%&*]|\{(\w+)}", expand_placeholder, template)


def _generate_filler(rng: Random) -> str:
    return "".join(
        rng.choice(_FILLER_WORDS) + rng.choice(_FILLER_GAPS)
        for _ in range(rng.randint(0, 8))
    )


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 24, seed: int = 0
) -> DataFrame:
    """Generate `per_template` (text, spans) rows for each PII template and hard negative, padded with random words."""
    rng = Random(seed)
    positives = [
        (kind, template)
        for kind, templates in TEMPLATES.items()
        for template in templates
    ]
    rows = []
    for kind, template in (
        positives + [(None, f"|{template}|") for template in HARD_NEGATIVES]
    ) * per_template:
        sentence = (
            _generate_filler(rng)
            + template
            + rng.choice([" {word} ", " {word} ", ". ", "\n"])
            + _generate_filler(rng)
        )
        prefix, value, suffix = (
            _fill_template(part, rng) for part in sentence.split("|")
        )
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append({"text": (prefix + value + suffix).rstrip(), "spans": spans})
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
        )
    )
