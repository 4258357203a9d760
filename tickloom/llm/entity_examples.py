"""Generate entity tagger training data without manual labels by inserting synthetic mentions into real text.

All names, numbers and secrets are randomly generated rather than taken from real people.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from tickloom.llm.entity_tagger import KEY_PREFIXES, Example, is_card_number

_KIND_OF_SLOT = {
    "first": "person",
    "last": "person",
    "full": "person",
    "shouted": "person",
    "secret": "secret",
    "password": "secret",
    "key": "secret",
    "account": "account",
    "card": "account",
    "telephone": "telephone",
    "dialled": "telephone",
}

# Sentence templates for initial mentions, repeat mentions and hard negatives (similar text with no entity).
_MENTION_TEMPLATES = {
    "person": (
        "My name is {full}.",
        "Name: {full}",
        "Dear {full},",
        "We met Mr. {last} there.",
        "Ask Mrs. {full} first.",
        "It was Ms {full} who came.",
        "Dr. {full} will see you.",
        "Prof. {last} agreed.",
        "Regards, {full}",
        "Sincerely, {full}",
        "The patient {full} was seen.",
        "Author: {full}",
        "Mein Name ist {full}.",
        "Herr {full} kommt.",
        "Frau {last} schreibt.",
        "Monsieur {full} arrive.",
        "Madame {last} répond.",
        "Je m'appelle {full}.",
        "Me llamo {full}.",
        "El señor {full} llega.",
        "La señora {last} escribe.",
    ),
    "secret": (
        'token = "{secret}"',
        'TOKEN = "{secret}"',
        "api_key={secret}",
        "secret: {secret}",
        "Bearer {secret}",
        'access_token: "{secret}"',
        "API_KEY = '{secret}'",
        'password = "{password}"',
        "password: {password}",
        "The password is {secret}.",
        "Passwort: {password}",
        'secret = "{secret}"',
        "client_secret={secret}",
        "{key}",
        "{key}",
        "Sign in with {key} there.",
        "password={secret}",
    ),
    "account": (
        "SSN {account}",
        "SSN: {account}",
        "The passport number is {account}.",
        "Passport: {account}",
        "IBAN {account}",
        "IBAN: {account}",
        "Pay into account {account} today.",
        "Account number: {account}",
        "Konto {account}",
        "{card}",
        "{card}",
        "Charge {card} for it.",
    ),
    "telephone": (
        "Call {telephone} now.",
        "Call me at {telephone}.",
        "Phone: {telephone}",
        "Tel. {telephone}",
        "Fax {telephone}",
        "My phone is {telephone}.",
        "Mobile: {telephone}",
        "Telefon {telephone}",
        "Téléphone : {telephone}",
        "Teléfono: {telephone}",
        "+{dialled}",
        "+{dialled}",
        "Try +{dialled} later.",
    ),
}
_REPEAT_TEMPLATES = (
    "{}",
    "Later {} left.",
    "{} said so.",
    "It went to {}.",
    "Then {} came up again.",
    "See {}, too.",
)
_TRAILING_PUNCTUATION = ("", "", "", ".", ".", ",", ",", ")", "*", ";")
_REPEAT_VARIANTS = {
    "full": ("full", "last", "first", "last", "shouted"),
    "last": ("last", "last", "shouted"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "The name of {thing} is old.",
    "Its name is unknown.",
    "Dear friends, welcome.",
    "They call it {thing}.",
    "The token limit is {number}.",
    "Keep it secret. {thing} matters.",
    "Take into account {number} cases.",
    "The password is wrong.",
    "The patient is well.",
    "The author wrote {thing}.",
    "Note: {word}",
    "mode = {word}",
    "size = {number}",
    'title = "{thing}"',
    "Commit {secret} is merged.",
    "Order {account} has shipped.",
    "Version {number}.{number} of {year}",
    "On {year}-0{digit}-1{digit} it rained.",
    "It costs {number},{number}.",
    "The phone rang in {year}.",
    "Copyright {year} {thing} {thing}.",
    "Released under the {acronym} {thing} License.",
    "Pages {number}-{number}",
    "Serial {serial}",
    "Host {number}.{number}.{number}.{number}",
    "{thing} ({year})",
    "As in ({number}) above.",
    "{number} + {number}",
)
_STANDALONE_TEMPLATES = (
    "{thing}",
    "{thing}",
    "{thing} {thing}",
    "{acronym}",
    "{number}",
    "{serial}",
    "{word}{digit}",
)


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` labeled examples that mix synthetic sentences with passages from `background_texts`.

    The passages are assumed to contain no entities, so words with digits, which could be entities, are removed.
    """
    rng = Random(seed)
    passages = [
        [word for word in text.split(" ") if not re.search("[0-9]", word)]
        for text in background_texts
    ]
    passages = list(filter(None, passages)) or [
        [_generate_word(rng) for _ in range(500)]
    ]
    return [_generate_example(rng, rng.choice(passages)) for _ in range(count)]


def _generate_example(rng: Random, background_words: list[str]) -> Example:
    entity_values = _generate_slot_values(rng)
    sentences = []
    for kind in ("person", rng.choice(["secret", "secret", "account", "telephone"])):
        mention_template = rng.choice(_MENTION_TEMPLATES[kind])
        slot = re.search(r"{(\w+)}", mention_template)[1]
        repeat_slots = rng.choices(
            _REPEAT_VARIANTS.get(slot, [slot]),
            k=rng.randrange(4 if kind == "person" else 2),
        )
        repeat_templates = [
            rng.choice(_REPEAT_TEMPLATES).format(f"{{{name}}}") for name in repeat_slots
        ]
        sentences += [
            (template, entity_values, True)
            for template in (mention_template, *repeat_templates)
        ]
    negatives = [
        *rng.sample(_HARD_NEGATIVE_TEMPLATES, 2),
        *(
            rng.choice(_REPEAT_TEMPLATES).format(s)
            for s in rng.sample(_STANDALONE_TEMPLATES, 3)
        ),
    ]
    sentences += [
        (template, _generate_slot_values(rng), False) for template in negatives
    ]
    rng.shuffle(sentences)

    text, spans = "", []
    for template, slot_values, has_entity in sentences:
        start = rng.randrange(len(background_words))
        text += "".join(
            f"{word} "
            for word in background_words[start : start + rng.choice([0, 3, 6, 12])]
        )
        for literal, slot, _, _ in string.Formatter().parse(
            template.rstrip(".,") + rng.choice(_TRAILING_PUNCTUATION)
        ):
            text += literal
            if slot and has_entity:
                spans.append(
                    (_KIND_OF_SLOT[slot], len(text), len(text) + len(slot_values[slot]))
                )
            text += slot_values[slot] if slot else ""
        text += rng.choice("   \n")
    return text, spans


def _generate_slot_values(rng: Random) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def fill_digits(*patterns: str) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), rng.choice(patterns))

    first_name = _generate_word(rng).capitalize()
    last_name = _generate_word(rng).capitalize()
    alphabet = rng.choice(
        ["0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits]
    )
    card_prefix = random_string(string.digits, 14, 15)
    serial_prefix = random_string(string.digits, 4, 17)
    return {
        "first": first_name,
        "last": last_name,
        "full": f"{first_name} {last_name}",
        "shouted": last_name.upper(),
        "secret": random_string(alphabet, 16, 48),
        "password": _generate_word(rng) + random_string(string.digits, 0, 3),
        "account": fill_digits(
            "###-##-####", "DE####################", "X########", "##########"
        ),
        "telephone": fill_digits(
            "(###) ###-####",
            "###-###-####",
            "0## #######",
            "0# ## ## ## ##",
            "###-####",
        ),
        "dialled": fill_digits("# (###) ###-####", "## ## #### ####", "# ###-###-####"),
        "key": rng.choice(KEY_PREFIXES)
        + random_string(rng.choice([alphabet, string.ascii_uppercase]), 16, 36),
        "card": next(
            card_prefix + digit
            for digit in string.digits
            if is_card_number(card_prefix + digit)
        ),
        "serial": next(
            serial_prefix + digit
            for digit in string.digits
            if not is_card_number(serial_prefix + digit)
        ),
        "thing": _generate_word(rng).capitalize(),
        "acronym": random_string(string.ascii_uppercase, 2, 6),
        "word": _generate_word(rng),
        "number": random_string(string.digits, 1, 3),
        "year": fill_digits("19##", "20##"),
        "digit": fill_digits("#"),
    }


def _generate_word(rng: Random) -> str:
    syllables = (
        rng.choice("bdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
    return "".join(syllables) + rng.choice(["", "", *"lmnrstx"])
