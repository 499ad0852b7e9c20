"""Detect PII and secrets in text, and generate format-preserving surrogates for them."""

import hmac
import ipaddress
import itertools
import string
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

# Common given names, grouped by gender and script.
_GIVEN_NAMES = (
    """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer
    Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
    """Ahmed Antonio Carlos Daniel David Diego Hans Jacques James Javier John Jorge Joseph Juan Klaus Luis
    Lukas Michael Miguel Mohammed Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
)
NAME_GROUP_BY_GIVEN_NAME = {name: group for group in _GIVEN_NAMES for name in group}

# Honorifics, mapped to the gender they imply.
_TITLES = {
    **dict.fromkeys(
        "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа κυρία".split(),
        "female",
    ),
    **dict.fromkeys("Herr Monsieur Mr Señor Sir Sr господин κύριος".split(), "male"),
    **dict.fromkeys("Dr Prof".split()),
}

# Surname suffixes that indicate gender.
_GENDERED_ENDING = regex.compile(
    r"(?<=..)(?:[oe]va?|sk[aiy]|dóttir|son|[ое]ва?|ина?|ская|ский|ος|ου|ης)$"
)


class _Script(NamedTuple):
    vowels: str
    consonants: str
    endings: dict[str, str]


_SCRIPTS = {
    "LATIN": _Script("aeiou", "bcdfghklmnprstvz", {"female": "a", "male": "o"}),
    "CYRILLIC": _Script("аеиоуя", "бвгдзклмнпрстф", {"female": "а", "male": "он"}),
    "GREEK": _Script("αεηιου", "βγδθκλμνπρτφ", {"female": "α", "male": "ος"}),
}

_ABBREVIATED_TITLES = "Dr Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()

# Self-introduction phrases in English, German, French and Spanish.
_INTRODUCTION_PATTERN = (
    "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|m['’]appelle|[Mm]e llamo"
)

# Cue words that usually precede or follow a person's name, and the conjunctions that join names.
_PERSON_PREFIX_CUES = "Dear|asked|met|said|says|told|Liebe|Lieber|sagte|traf|Cher|Chère|déclare|selon|Estimad[ao]|dijo|según"
_PERSON_SUFFIX_CUES = "born|met|said|says|told|who|wrote|geboren|sagte|schrieb|traf|a déclaré|a dit|née?|dijo|escribió|nació"
_CONJUNCTIONS = "and|und|et|y"

# Lowercase particles inside names.
_PARTICLES = "(?:(?:al|bin|da|de|del|della|der|di|dos|du|la|le|van|von|zu) ){0,2}"

_TITLE = "|".join(
    rf"{title}\.?" if title in _ABBREVIATED_TITLES else title for title in _TITLES
)
_LISTED_NAMES_PATTERN = "|".join(NAME_GROUP_BY_GIVEN_NAME)
_NAME_WORD = r"\b(?:\p{Lu}')?\p{Lu}[\p{Ll}\p{M}]+(?:-?\p{Lu}[\p{Ll}\p{M}]+)*\b"
_UPPERCASE_WORD = r"\b(?:\p{Lu}')?\p{Lu}[\p{Lu}\p{M}]{2,}(?:-[\p{Lu}\p{M}]+)*\b"
NAME_TOKEN_REGEX = regex.compile(f"{_NAME_WORD}|{_UPPERCASE_WORD}")

# In these patterns, the repeated group ``word`` captures each word of a name.
_WORD = f"(?P<word>{_NAME_WORD})"
_NEXT_WORD = rf"(?: (?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}{_WORD})"
_FULL_NAME = f"{_WORD}{_NEXT_WORD}{{1,3}}"
_FULL_NAME_LIST = f"{_FULL_NAME}(?:(?:,|,? (?:{_CONJUNCTIONS})) {_FULL_NAME}){{0,9}}"
_NAME_SEQUENCE_REGEX = regex.compile(f"{_WORD}{_NEXT_WORD}+")
_DEFINITE_NAME_REGEX = regex.compile(
    rf"\b(?:{_TITLE}|{_INTRODUCTION_PATTERN}|(?P<word>{_LISTED_NAMES_PATTERN}))(?: (?:{_TITLE}))*{_NEXT_WORD}+"
)
_LIKELY_NAMES_REGEX = regex.compile(
    rf"\b(?=(?:{_PERSON_PREFIX_CUES}) {_FULL_NAME_LIST})| (?=(?:{_PERSON_SUFFIX_CUES})\b)(?<={_FULL_NAME_LIST},? )|{_WORD}, (?P<word>{_LISTED_NAMES_PATTERN})\b"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_DIGIT_SEPARATOR = "[ .-]"
_HEX = "[0-9A-Fa-f]"

# The left-hand side of a secret assignment, and key prefixes that only identify the issuer.
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_SECRET_PREFIX_REGEX = regex.compile(
    r"(?:A[KS]IA|sk[-_]|gh[opsu]_|xox[abp]-)(?=.{12})|"
)

# Group 1 is the span to replace. Overlaps are resolved by earliest start, then by the order of kinds below.
_PATTERNS = {
    "email": regex.compile(r"(?<![\w.%+-])([\w.%+-]+@[\w-]+(?:\.[\w-]+)+)"),
    **{
        kind: regex.compile(pattern, regex.ASCII)
        for kind, pattern in {
            "secret": rf"(?|{_SECRET_ASSIGNMENT}([\w+/.=-]{{6,}})|(A[KS]IA[A-Z\d]{{16,}})|([\da-f]{{24,}}))",
            "iban": r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
            "card": r"(?<![^\W_]|\d\.)([2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))(?![a-f]*\d)",
            "ip_address": rf"(?<!\d\.?)((?:{_OCTET}\.){{3}}{_OCTET})(?!\.?\d)",
            "ipv6_address": rf"(?<!\w|\d:|::)({_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{1,7}})(?!:*\w|\.\d)",
            "mac_address": rf"(?<!\w|\b{_HEX}{{2}}[:-])({_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}})(?![:-]?\w)",
            "national_id": r"(?<![\w-])(\d{3}-\d\d-\d{4})(?!-?\d)",
            "phone": rf"(?|(\(\d{{2,4}}\){_DIGIT_SEPARATOR}?\d{{3,4}}{_DIGIT_SEPARATOR}?\d{{3,4}})|\b(\d{{3}}{_DIGIT_SEPARATOR}\d{{3}}{_DIGIT_SEPARATOR}\d{{4}})"
            rf"|(?<!\w|\d[ .,/-])(0[1-9](?:{_DIGIT_SEPARATOR}\d\d){{4}}|0[1-9]\d{{1,3}}[ /-]\d{{6,8}})"
            rf"|\b(?=[2-9]\d\d )(?<=(?i:tel|tél|fon|phone|móvil).{{0,60}})(\d{{3}}(?: \d{{3}} \d{{3}}|(?: \d\d){{3}}))"
            rf"|(?<!\w)\+(?:[17]|\d\d){_DIGIT_SEPARATOR}?(\d(?:{_DIGIT_SEPARATOR}?\d){{7,11}}))(?!\d)",
        }.items()
    },
}

# Matches every text that contains a candidate name, and is simple enough for a fast scan.
NAME_PREFILTER_PATTERN = rf"(?:\p{{Lu}}[\p{{Ll}}\p{{M}}]+,?|{_TITLE}|{_INTRODUCTION_PATTERN}) {_PARTICLES}\p{{Lu}}"

# Matches every text that contains a mention, except for names learned from other texts.
PII_PREFILTER_PATTERN = (
    rf"@|\d[ .)-]?\d[ .)-]?\d|[A-Z]\d\d|{_HEX}{{2}}(?:::?|-){_HEX}|{NAME_PREFILTER_PATTERN}"
    rf"|{_SECRET_ASSIGNMENT}|A[KS]IA|[\da-f]{{24}}"
)

# Kinds whose values are compared ignoring separators.
_GROUPED_KINDS = ("iban", "card", "national_id", "phone", "mac_address")

# Kinds whose values are compared ignoring case.
_CASE_INSENSITIVE_KINDS = ("ipv6_address", "mac_address", "name")

_SHORTEST_IBAN, _SHORTEST_HEX_KEY = 15, 24

# After this many collisions, the format's value space is treated as exhausted and surrogates get longer.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6

ChoiceFn = Callable[[Sequence], object]


class Mention(NamedTuple):
    """An entity span in code points, with the normalised ``value`` shared by all its surface forms."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def find_mentions(
    text: str, known_names: Mapping[str, str] | None = None
) -> list[Mention]:
    """Return non-overlapping mentions sorted by start. ``known_names`` maps surface forms to canonical names."""
    mentions = []
    for mention in sorted(
        [*_find_pattern_mentions(text), *_find_name_mentions(text, known_names or {})],
        key=lambda m: m.start,
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def find_candidate_names(text: str) -> set[str]:
    """Return the words of definite names, and of full names next to a cue word such as "said"."""
    matches = (
        match
        for pattern in (_DEFINITE_NAME_REGEX, _LIKELY_NAMES_REGEX)
        for match in pattern.finditer(text)
    )
    return {word for match in matches for word in _extract_name_words(match)}


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a surrogate for ``value`` that can only be derived with ``key``. Each attempt uses a new seed."""
    choose = _make_keyed_chooser(key, kind, value, attempt)
    extra_length = max(attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    if kind == "name":
        return _generate_name(key, value, gender, choose, extra_length)
    if kind == "secret":
        return _generate_secret(value + "0" * extra_length, choose)
    if kind == "email":
        user, _, domain = value.rpartition("@")
        domain_name, _, tld = domain.rpartition(".")
        return f"{_scramble(user + '0' * extra_length, choose)}@{_scramble(domain_name, _make_keyed_chooser(key, domain_name))}.{tld}"
    if kind == "ip_address":
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
        return ".".join(
            str(choose(range(1, 224) if extra_length else ranges_by_width[len(octet)]))
            for octet in value.split(".")
        )
    if kind == "ipv6_address":
        return regex.sub(
            r"(?<=:)[1-9a-f]\w*",
            lambda match: _generate_hex(4 if extra_length else len(match[0]), choose),
            value,
        )
    if kind == "mac_address":
        return _generate_hex(len(value), choose)
    if kind == "card":
        payload = value[0] + _scramble(value[1:-1], choose)
        return payload + str(
            (_luhn_remainder(value) - _luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = _scramble(value[4:], choose)
        return (
            f"{value[:2]}{98 - _iban_remainder(value[:2] + '00' + account):02}{account}"
        )
    trunk_prefix = "0" if value[0] == "0" else ""
    return (
        trunk_prefix
        + choose("2345678")
        + _scramble(value[len(trunk_prefix) + 1 :] + "0" * extra_length, choose)
    )


def match_original_format(kind: str, original: str, surrogate: str) -> str:
    """Apply the original mention's separators and case to a surrogate."""
    if kind in _CASE_INSENSITIVE_KINDS and original.isupper():
        surrogate = surrogate.upper()
    if kind in _GROUPED_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if character.isalnum() else character
            for character in original
        ) + "".join(surrogate_chars)
    if kind == "email":
        char_pairs = zip(original.ljust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)
    return surrogate


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            raw_value = (
                _trim_iban_trailing_words(match[1])
                if kind == "iban"
                else match[1].rstrip(".")
            )
            if value := _validate_and_normalise(kind, raw_value):
                yield Mention(
                    match.start(1), match.start(1) + len(raw_value), kind, value
                )


def _trim_iban_trailing_words(iban: str) -> str:
    """Drop trailing groups until the IBAN validates, since uppercase words such as currency codes also match."""
    while not _validate_and_normalise("iban", iban) and " " in iban[_SHORTEST_IBAN:]:
        iban = iban.rpartition(" ")[0]
    return iban


def _validate_and_normalise(kind: str, raw_value: str) -> str | None:
    """Return an entity's canonical value, or None if the match is a false positive."""
    if kind == "secret":
        # Separator lines, placeholders such as xxxxxx, and long decimal numbers are not sensitive.
        is_false_positive = (
            len(set(filter(str.isalnum, raw_value))) < 2
            or raw_value.isdigit()
            and len(raw_value) >= _SHORTEST_HEX_KEY
        )
        return None if is_false_positive else raw_value
    value = (
        "".join(filter(str.isalnum, raw_value))
        if kind in _GROUPED_KINDS
        else raw_value.lower()
    )
    if kind == "card":
        return value if _luhn_remainder(value) == 0 else None
    if kind == "iban":
        return value if _iban_remainder(value) == 1 else None
    if kind == "mac_address":
        # Six pairs of decimal digits are more likely a timestamp.
        return None if value.isdigit() else value.lower()
    return _normalise_ipv6_host(value) if kind == "ipv6_address" else value


def _normalise_ipv6_host(raw_address: str) -> str | None:
    """Return the compressed form of an IPv6 address, or None if it is invalid or non-identifying.

    Addresses with fewer than three non-zero groups, such as fe80::1, do not identify anyone.
    """
    try:
        address = ipaddress.IPv6Address(raw_address).compressed
    except ValueError:
        return None
    return (
        address
        if sum(bool(group.strip("0")) for group in address.split(":")) >= 3
        else None
    )


def _find_name_mentions(text: str, known_names: Mapping[str, str]) -> Iterator[Mention]:
    """Yield every occurrence of a known name or of a word from a definite name in the text.

    A name is definite if it follows a title or an introduction, or starts at a listed or known name.
    Its words also match in uppercase elsewhere in the text, if they have at least three letters.
    """
    gender_by_name = {}
    for match in _DEFINITE_NAME_REGEX.finditer(text):
        names = _extract_name_words(match)
        gender_by_name |= {name: gender_by_name.get(name) for name in names}
        if len(names) > 1:
            gender_by_name[names[0]] = gender_by_name[names[0]] or _TITLES.get(
                match[0].split()[0].rstrip(".")
            )
    if not gender_by_name and not known_names:
        return
    words = list(NAME_TOKEN_REGEX.finditer(text))
    for match in (
        _NAME_SEQUENCE_REGEX.finditer(text)
        if any(word[0] in known_names for word in words)
        else ()
    ):
        for name in itertools.dropwhile(
            lambda word: word not in known_names, _extract_name_words(match)
        ):
            gender_by_name.setdefault(name)
    name_by_variant = {
        variant: name for name in gender_by_name for variant in (name, name.upper())
    }
    for word in words:
        if name := name_by_variant.get(word[0]) or known_names.get(word[0]):
            yield Mention(*word.span(), "name", name, gender_by_name.get(name))


def _extract_name_words(match: "regex.Match") -> list[str]:
    return [word for word in match.captures("word") if word not in _TITLES]


def _generate_name(
    key: bytes, name: str, gender: str | None, choose: ChoiceFn, extra_length: int
) -> str:
    if name in NAME_GROUP_BY_GIVEN_NAME:
        shuffled_names = sorted(
            NAME_GROUP_BY_GIVEN_NAME[name],
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        return shuffled_names[shuffled_names.index(name) - 1]
    script = _SCRIPTS.get(_get_script_name(name[0]))
    suffix_match = _GENDERED_ENDING.search(name)
    suffix = (
        script.endings[gender]
        if script and gender
        else suffix_match[0] if suffix_match else ""
    )
    stem = (
        name[: max(len(name) - len(suffix), 2)]
        + (name.lower() * extra_length)[:extra_length]
    )
    return next(
        candidate
        for _ in itertools.count()
        if (candidate := _scramble(stem, choose) + suffix)
        not in NAME_GROUP_BY_GIVEN_NAME
    )


def _generate_secret(secret: str, choose: ChoiceFn) -> str:
    if regex.fullmatch(r"[0-9a-f]+", secret):
        return "".join(
            choose(string.digits if character.isdigit() else "abcdef")
            for character in secret
        )
    issuer_prefix = _SECRET_PREFIX_REGEX.match(secret)[0]
    return issuer_prefix + _scramble(secret[len(issuer_prefix) :], choose)


def _generate_hex(length: int, choose: ChoiceFn) -> str:
    """Generate a hex string that starts with a letter, so it has no leading zeros and cannot be mistaken for a date."""
    return choose("abcdef") + "".join(
        choose("0123456789abcdef") for _ in range(length - 1)
    )


def _make_keyed_chooser(key: bytes, *seed_parts: object) -> ChoiceFn:
    """Return a deterministic choice function seeded by ``key`` and ``seed_parts``."""
    seed = hmac.digest(key, repr(seed_parts).encode(), "sha256")
    counter = itertools.count()

    def choose(options: Sequence) -> object:
        return options[
            int.from_bytes(hmac.digest(seed, b"%d" % next(counter), "sha256"), "big")
            % len(options)
        ]

    return choose


def _scramble(text: str, choose: ChoiceFn) -> str:
    return "".join(choose(_get_replacement_chars(character)) for character in text)


def _get_replacement_chars(character: str) -> Sequence[str]:
    """Return replacements of the same character class, such as digits, or vowels of the same script and case."""
    if character in string.digits:
        return string.digits
    if not character.isalnum():
        return character
    script_name = _get_script_name(character)
    if script := _SCRIPTS.get(script_name):
        is_vowel = unicodedata.normalize("NFD", character.lower())[0] in script.vowels
        letters = script.vowels if is_vowel else script.consonants
        return letters.upper() if character.isupper() else letters
    nearby_chars = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    category = unicodedata.category(character)
    return [
        candidate
        for candidate in nearby_chars
        if _get_script_name(candidate) == script_name
        and unicodedata.category(candidate) == category
    ]


def _get_script_name(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )
