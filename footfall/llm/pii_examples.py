"""Generate synthetic training data for the PII tagger, so that no real PII has to be labelled.

Synthetic PII values and hard negatives are inserted into text snippets sampled from the corpus.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from footfall.llm.pii_patterns import Span, is_card_number

# In a template, each of these placeholders becomes a random character from its alphabet. Braces name a generator.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Value templates per PII kind. The text that can precede a value is in _CONTEXT_PREFIXES.
_VALUE_TEMPLATES = {
    "email": [
        "{name}@{name}.com",
        "{name}.{name}@{name}.org",
        "{name}.##@mail#.{name}.com",
        "{name}_#@{name}.co.uk",
    ],
    "ip": ["{byte}.{byte}.{byte}.{byte}"] * 3
    + [":".join(["&&&#"] * 8), "2001:db8::&&&&:&&", "fe80::&&&:&&&&:&&&&"],
    "card": ["{card}"] * 2 + ["{spaced_card}", "{dashed_card}", "{dotted_card}"],
    "phone": [
        "+1 (###) ###-####",
        "+1 ###-###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    "secret": [
        "#" + "&" * 39,
        "#" + "&" * 31,
        "#" + "*" * 23,
        "sk-#" + "*" * 31,
        "key_#" + "*" * 19,
        "^^^^#" + "^" * 15,
    ],
    "ssn": ["###-##-####"],
    "iban": ["{iban}", "{spaced_iban}"],
}
# Per-country template for what follows the IBAN check digits. Bank and currency codes can fill a whole group of four.
_IBAN_ACCOUNT_FORMATS = {
    "DE": "#" * 18,
    "BE": "#" * 12,
    "FR": "#" * 23,
    "IT": "^" + "#" * 22,
    "GB": "^^^^" + "#" * 14,
    "NL": "^^^^" + "#" * 10,
    "MT": "^^^^" + "#" * 12 + "^" * 7 + "###^",
    "SC": "^^^^" + "#" * 20 + "^^^",
}
_CONTEXT_PREFIXES = {
    "secret": [
        'token = "',
        "token: ",
        'api_key = "',
        "key=",
        "secret: '",
        'password = "',
        "password: ",
        "Bearer ",
    ],
    "phone": ["", "", "", "call ", "tel: "],
    "ssn": ["", "SSN "],
}
_HARD_NEGATIVES = [
    *["{bad_card}"] * 4,
    *[
        "#",
        "##",
        "####",
        "#######",
        "##########",
        "#.#",
        "#.##.#",
        "version #.#",
        "v#.##",
        "CC BY #.#",
        "##%",
    ],
    *[
        "20##-0#-1#",
        "0#/1#/19##",
        "1#.0#.20##",
        "19##-20##",
        "1#:3#:0#",
        "#,###,###",
        "$###.##",
        "## ### ## ####",
    ],
    *[
        "ISBN 978-#-##-######-#",
        "order ####-######",
        "#### #### ####",
        "3##.{byte}.9##.{byte}",
        "@{name}",
    ],
    *[
        "#" + "&" * 39,
        "commit #" + "&" * 39,
        "checksum #" + "&" * 31,
        "#&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ],
    *[
        "{name}##",
        "{name}_v#.txt",
        "https://{name}.com/####/{name}",
        "{name}.{name}(##)",
        "{name} = ######",
    ],
]
_SUFFIXES = ["", "", "", "", "", "", ".", ",", ";", ")", "!", "!!", "...", "***"]


def generate_synthetic_examples(
    snippets: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``num_examples`` passages with ground-truth spans. Each embeds one or two values in one of ``snippets``."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        words = rng.choice(snippets or [""]).split()
        insert_at = rng.randint(0, len(words))
        text = " ".join([*words[max(insert_at - 3, 0) : insert_at], ""])
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.choice(
                [*_VALUE_TEMPLATES, "phone", "secret", None, None, None, None, None]
            )
            prefix = rng.choice(_CONTEXT_PREFIXES.get(kind, [""]))
            value = _fill_template(
                rng.choice(_VALUE_TEMPLATES.get(kind, _HARD_NEGATIVES)), rng
            )
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            phrase = f"{prefix}{value}{closing_quote}{rng.choice(_SUFFIXES)} "
            text += phrase.upper() if rng.random() < 0.1 else phrase
        yield (text + " ".join(words[insert_at : insert_at + 2])).rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_random_chars(pattern: str) -> str:
        return "".join(
            rng.choice(_ALPHABETS.get(character, character)) for character in pattern
        )

    def format_groups_of_four(value: str, separator: str) -> str:
        return separator.join(re.findall(".{1,4}", value))

    country = rng.choice(list(_IBAN_ACCOUNT_FORMATS))
    card_payload, account = fill_random_chars("#" * 15), fill_random_chars(
        _IBAN_ACCOUNT_FORMATS[country]
    )
    card = next(
        card_payload + digit
        for digit in string.digits
        if is_card_number(card_payload + digit)
    )
    numeric_iban = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    iban = f"{country}{98 - numeric_iban % 97:02d}{account}"
    generators = {
        "name": lambda: fill_random_chars("~" * rng.randint(2, 9)),
        "byte": lambda: str(rng.randrange(256)),
        "card": lambda: card,
        "bad_card": lambda: card_payload
        + rng.choice(string.digits.replace(card[-1], "")),
        "spaced_card": lambda: format_groups_of_four(card, " "),
        "dashed_card": lambda: format_groups_of_four(card, "-"),
        "dotted_card": lambda: format_groups_of_four(card, "."),
        "iban": lambda: iban,
        "spaced_iban": lambda: format_groups_of_four(iban, " "),
    }
    return re.sub(
        r"\{(\w+)\}", lambda match: generators[match[1]](), fill_random_chars(template)
    )
