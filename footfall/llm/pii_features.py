"""Extract candidate segments and their span-level features from a passage for the PII tagger."""

import ipaddress
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np

from footfall.llm.pii_patterns import extract_digits, is_card_number, is_ipv4
from footfall.llm.semi_crf import NO_FEATURE, Segments

# An entity must contain one of these trigger characters, so names and street addresses are not detected.
TRIGGER_PATTERN = re.compile("[0-9@]")

MAX_ENTITY_TOKENS = 16
_MIN_ENTITY_CHARS = 6
_NUM_FEATURES = 13


class Passage:
    """A short text, tokenized into alphanumeric runs and individual symbols."""

    def __init__(self, text: str):
        self.text = text
        self.starts = []
        self.ends = []
        self._has_clue = []
        for word in re.finditer(r"\S+", text):
            has_trigger = TRIGGER_PATTERN.search(word[0]) is not None
            for token in re.finditer(r"[^\W_]+|.", word[0]):
                self.starts.append(word.start() + token.start())
                self.ends.append(word.start() + token.end())
                self._has_clue.append(has_trigger)

    def segments(self, get_feature_id: Callable[[str], int]) -> Segments:
        """Return a non-entity segment per token and all candidate entity spans. ``get_feature_id`` encodes features."""
        rows = [
            (i, i + 1, False, self._token_features(i)) for i in range(len(self.starts))
        ]
        for first_token, start in enumerate(self.starts):
            if not (self.text[start].isalnum() or self.text[start] in "+("):
                continue
            if not (trigger := TRIGGER_PATTERN.search(self.text, start)):
                break
            for last_token in range(
                first_token, min(first_token + MAX_ENTITY_TOKENS, len(self.starts))
            ):
                end = self.ends[last_token]
                if (
                    end > trigger.start()
                    and end - start >= _MIN_ENTITY_CHARS
                    and self.text[end - 1].isalnum()
                ):
                    rows.append(
                        (
                            first_token,
                            last_token + 1,
                            True,
                            self._span_features(first_token, last_token),
                        )
                    )
        first_token, end, is_entity, feature_names = zip(*rows, strict=True)
        feature_ids = [
            [*map(get_feature_id, row), *[NO_FEATURE] * (_NUM_FEATURES - len(row))]
            for row in feature_names
        ]
        return Segments(
            np.array(first_token),
            np.array(end),
            np.array(is_entity),
            np.array(feature_ids),
        )

    @cached_property
    def _cues(self) -> list[str]:
        """Each token's cue word: the nearest preceding word, if at most three symbols separate them."""
        cues, cue, distance = [], "", 0
        for start, end in zip(self.starts, self.ends, strict=True):
            cues.append(cue if distance <= 3 else "")
            token = self.text[start:end]
            cue, distance = (
                (token.lower() * token.isalpha(), 0)
                if token.isalnum()
                else (cue, distance + 1)
            )
        return cues

    def _token_features(self, index: int) -> list[str]:
        if not self._has_clue[index]:
            return []
        return [
            "outside",
            f"outside {_word_shape(self.text[self.starts[index] : self.ends[index]])}",
        ]

    def _span_features(self, first_token: int, last_token: int) -> list[str]:
        start = self.starts[first_token]
        end = self.ends[last_token]
        cue = self._cues[first_token]
        span = self.text[start:end]
        shape = _word_shape(span)
        length_bucket = min(len(span) // 4, 12)
        left_shape = _word_shape(self.text[max(start - 2, 0) : start])
        right_shape = _word_shape(self.text[end : end + 2])
        passed_checks = [
            name for name, validator in _VALIDATORS.items() if validator(span)
        ]
        return [
            "entity",
            f"shape {shape}",
            f"layout {re.sub('[0-9]', '9', span) if 'a' not in shape and 'x' not in shape else ''}",
            f"signs {''.join(sorted(set(shape)))}",
            f"size {length_bucket} {shape[-1]}",
            f"digits {min(len(extract_digits(span)), 24)} {shape[0]}",
            f"checks {passed_checks}",
            f"checked shape {passed_checks} {shape}",
            f"clue in every word {passed_checks} {all(self._has_clue[first_token : last_token + 1])}",
            f"before {left_shape.rpartition(' ')[2]}",
            f"after {right_shape.partition(' ')[0]}",
            f"cue {cue}",
            f"amid numbers {left_shape == '9 '} {right_shape == ' 9'}",
        ]


def _word_shape(text: str) -> str:
    """Replace each alphanumeric run in ``text`` with ``9`` (digits), ``a`` (letters) or ``x`` (mixed)."""
    return re.sub(
        r"[^\W_]+",
        lambda match: "9" if match[0].isdigit() else "a" if match[0].isalpha() else "x",
        text,
    )


def _is_ipv6(text: str) -> bool:
    try:
        return text.count(":") > 2 and bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact):
        return False
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_VALIDATORS = {
    "luhn": lambda text: not re.search("[^0-9 .-]", text) and is_card_number(text),
    "ipv4": is_ipv4,
    "ipv6": _is_ipv6,
    "iban": _is_iban,
    "mailbox": re.compile(r"[\w.%+-]++@[\w-]++(\.[\w-]++)+").fullmatch,
}
