"""Synthetic annotated texts that train the default tagger on the contexts in which PII appears.

Surnames, secrets, numbers and most filler words are random letters and digits, so the tagger can
learn only context cues, word shapes and repetition, and cannot memorise a particular person.

In a *template*, ``@`` marks the mention and ``{name}`` expands to a word from that lexicon class,
one of the ``_FORMS``, or the output of the ``_MentionGenerator`` method of that name.
"""

from __future__ import annotations

import random
import re
import string

from protonflow.llm.lexicon import WORD_CLASSES
from protonflow.llm.skip_chain import Span

# Templates keyed by (generator name, entity label). A label of None marks a hard negative.
_MENTION_TEMPLATES = {
    ("any_name", "person"): (
        *("{Title}. @", "{Title}. @", "{Title} @", "{Title} @", "{Title}. {Title}. @"),
        *(
            "{Role}: @",
            "{Role}: @",
            '"{role}": "@"',
            "{role}{binder}@",
            "{Greeting} @,",
        ),
        *(
            "{Greeting} {Title}. @,",
            "{Closing},\n@\n",
            "{Closing}, @",
            "my name {copula} @",
        ),
        "{naming} @",
    ),
    ("full_name", "person"): (
        *(
            "{Header}: @",
            "{Addressee}: @",
            "{Role}: @",
            "{authorship} by @",
            "{Authorship} by: @",
        ),
        *("@ {speech}", "{Closing},\n@\n"),
    ),
    ("known_name", "person"): (
        "@",
        "@",
        "@",
        "@",
        "{function} @",
        "(@)",
        "{role} @",
        "{header} @",
    ),
    ("quiet_name", "person"): ("my name {copula} @,", "{role}: @\n"),
    ("any_secret", "secret"): (
        *(
            "{secret}{binder}@",
            "{secret}{binder}@",
            "{Secret}{binder}@",
            '{secret}{binder}"@"',
        ),
        *(
            "{secret}{binder}'@'",
            '"{secret}": "@"',
            "{word}_{secret}=@",
            "--{secret}=@",
        ),
        *(
            "{key_owner}_{key}{binder}@",
            '{key_owner}_{key}{binder}"@"',
            "{Key_owner} {key}: @",
        ),
        *(
            "{secret}_{key}{binder}@",
            "{address}?{secret}=@&{word}={word}",
            "{secret}{binder}@==",
        ),
        *("{word}={word};{secret}=@;", '{secret}{binder}"@="'),
    ),
    ("hard_secret", "secret"): (
        *("{secret} {copula} @", '{secret} {copula} "@"', "{key} {copula} @"),
        "{secret} {copula}: @",
    ),
    ("login_secret", "secret"): ("{protocol}://{word}:@{at}{word}.{word}/{word}",) * 2,
    ("long_secret", "secret"): (
        "{Scheme} @",
        "{secret} @",
        "{key}{binder}@",
        "{key} @",
    ),
    ("prefixed_key", "secret"): ("@", "{word}{binder}@", '"@"'),
    ("phrase", "secret"): ('{secret}{binder}"@"',),
    ("digit_groups", "account"): (
        *(
            "{Account} @",
            "{Account}: @",
            "{Account} {number} @",
            "{account} {number}. @",
        ),
        *(
            "{Account} {Number}: @",
            "{account} {number} {copula} @",
            "{Account} {copula} @",
        ),
    ),
    ("capitals", None): (
        *(
            "@",
            "@",
            "@",
            "{function} @",
            "{Word}: @",
            '"{word}": "@"',
            "\n@\n",
            "{by} @",
        ),
        *(
            "@ {Place}",
            "{Place} {particle} @",
            "{word} {copula} @",
            "{Function} @ {speech}",
        ),
        *("{listed}. @", "{Function} @", "{capitals}, @", "@, {Word} {figures}"),
        *["@", "@", "{function} @", "{header} @", "{by} @", "{particle} @"] * 3,
    ),
    ("word", None): (
        *(
            "{Greeting} {Addressee}, @",
            "{Greeting} {Addressee} {Addressee},\n@",
            "{Closing}, @",
        ),
        *(
            "{Greeting} {Addressee} {Role}, @",
            "{greeting} {addressee} @",
            "{Greeting}, @",
        ),
        *(
            "{Closing},\n{Function} {Word} {Addressee}\n@",
            "{Closing},\n{Addressee} {Word}\n@",
        ),
        *(
            "{Given_name} {Place} @",
            "{Given_name} {Word} {Place} @",
            "{Place} {Given_name} @",
        ),
        *("{secret}{binder}{placeholder} @", "{Secret}{binder}{Placeholder} @"),
        *(
            "{Secret} {Word} @",
            "{secret} = {word}({filler}) @",
            "{secret} = {word}.{word}(@)",
        ),
        *(
            "{secret} = {placeholder}.@",
            "{secret} {copula} @",
            "{key}{binder}@",
            "{role}{binder}@",
        ),
        *(
            "{Scheme} @",
            "{Role} {Word} @",
            "{Calendar} {Word} @",
            "{Listed} @",
            "{Header}: @",
        ),
    ),
    ("any_secret", None): (
        *["@", "@", "{function} @", "{word}{binder}@", '{word}{binder}"@"'] * 2,
        *("{word} {copula} @", "{function} {copula} @"),
    ),
    ("digit_groups", None): (
        *(
            "@",
            "@",
            "{Word}: @",
            "{word} {number} @",
            "{word} {number}. @",
            "{Word} {Number}: @",
        ),
        *("{word} {copula} @", "{word} {copula}: @"),
    ),
    ("figures", None): ("@", "{Word} @", "{Calendar} @", "{account} {function} @"),
    ("address", None): (*"@" * 4, "{function} @", "{listed} @", "{word}{binder}@"),
    ("stutter", None): ("@",),
}
# Additional template placeholders and their possible expansions.
_FORMS = {
    "binder": ("=", "=", " = ", ": ", ": ", ":", " : "),
    "listed": [
        f"{{{name}}}" for name in WORD_CLASSES if name not in ("given_name", "title")
    ],
    "filler": (
        *["{word}"] * 4,
        "{syllable}",
        "{function}",
        "{function}",
        "{particle}",
        "{listed}",
    ),
    "phrase": [" ".join(["{word}"] * n_words) for n_words in range(2, 6)],
    "capitals": (
        *("{Word}", "{Word}", "{Word} {Word}", "{Word} {Word} {Word}", "{Word}-{Word}"),
        *("{Word}{Word}", "{Filler} {Filler}", "{Syllable}. {Filler}"),
    ),
    "address": (
        *(
            "https://{word}.{word}/{word}",
            "/{word}/{listed}/{word}.{syllable}",
            "{word}-{word}",
        ),
        *("{listed}_{word}", "{word}'s", "{filler}-{filler}"),
        "{filler}-{filler}-{filler}-{filler}",
        *(
            "{syllable}.{word}({filler})",
            "{word}.{Word}.{word}_{filler}",
            "{word}-{figures}",
        ),
        *(
            "{protocol}://{word}:{digits}/{word}",
            "{protocol}://{word}{at}{word}.{syllable}",
        ),
        "https://{word}.{syllable}/{piece}/{piece}?{word}={piece}#{filler}-{filler}",
    ),
    "surname": (*["{Word}"] * 10, "{Word}-{Word}", "O'{Word}", "Mc{Word}"),
    "known_name": (
        *["{Given_name} {surname}"] * 6,
        *("{Given_name} {initial}. {surname}", "{Given_name} {Word} {surname}"),
        *("{Given_name} {Given_name} {surname}", "{Given_name} {particle} {surname}"),
        *("{Given_name}-{Given_name} {surname}", "{Given_name} {Given_name}"),
        *(
            "{Given_name} {particle} {particle} {surname}",
            "{Given_name} {particle} {surname}",
        ),
    ),
    "full_name": (*["{known_name}", "{Word} {surname}"] * 2, "{Word} {Word} {surname}"),
    "any_name": (
        *["{full_name}", "{surname}"] * 3,
        "{Given_name}",
        "{initial}. {surname}",
    ),
    "quiet_name": ("{given_name} {word}",),
    "piece": (
        "{word}",
        "{Word}",
        "{syllable}",
        "{word}{digits}",
        "{digits}",
        "{short_secret}",
    ),
    "hard_secret": (
        *(
            "{piece}{symbol}{piece}",
            "{piece}{symbol}{filler}{symbol}{piece}",
            "{word}{digits}",
        ),
        *("{piece}{symbol}{piece}{symbol}{filler}{symbol}{piece}", "{Word}{digits}"),
        *("{word}-{word}-{word}", "{word}_{filler}", "{long_secret}"),
    ),
    "login_secret": ("{piece}", "{word}{digits}", "{piece}-{piece}", "{piece}_{piece}"),
    "at": ("@",),
    "any_secret": (
        *["{hard_secret}"] * 4,
        *("{long_secret}", "{prefixed_key}", "{word}", "{short_secret}"),
    ),
}
_ALPHABETS = (
    string.hexdigits.lower(),
    string.hexdigits.upper(),
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
)
_BASE64_ALPHABETS = _ALPHABETS[-1] + "++//", _ALPHABETS[-1] + "--__.."
_ENCLOSURES = (
    *[("", "")] * 7,
    *('""', '""', "''", "()", "[]", "``", ("* ", ""), ("", ":"), ("", "=")),
)
_SEPARATORS = (
    *" " * 14,
    ", ",
    ", ",
    ". ",
    ". ",
    ". ",
    ".\n",
    "\n",
    " | ",
    "! ",
    "? ",
    " - ",
    "; ",
)


def generate_seed_mentions(
    n_texts: int = 5000, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate texts and their entity spans. Hard negatives have no span, even when repeated."""
    generator = _MentionGenerator(seed)
    examples = [generator.annotated_text() for _ in range(n_texts)]
    return [text for text, _ in examples], [spans for _, spans in examples]


class _MentionGenerator(random.Random):
    _CHOICES = [
        (*key, template)
        for key, templates in _MENTION_TEMPLATES.items()
        for template in templates
    ]

    def annotated_text(self) -> tuple[str, list[Span]]:
        parts = [
            part for _ in range(self.randint(1, 7)) for part in self._occurrences()
        ]
        self.shuffle(parts)
        text, spans, noisy = "", [], self.random() < 0.08
        for prefix, mention, suffix, label in parts:
            text += self._filler(self.randint(1 if text else -1, 6), noisy) + prefix
            if label:
                spans.append(Span(label, len(text), len(text) + len(mention)))
            text += mention + suffix + self._separator(noisy)
        text += self._filler(self.randint(0, 3), noisy)
        use_uppercase = self.random() < (0.4 if noisy else 0.04) and len(
            text.upper()
        ) == len(text)
        return text.upper() if use_uppercase else text, spans

    def _occurrences(self) -> list[tuple[str, str, str, str | None]]:
        """Return (prefix, mention, suffix, label) per occurrence of one entity or hard negative."""
        generator_name, label, template = self.choice(self._CHOICES)
        mention, (prefix, suffix) = self._make(generator_name), map(
            self._fill, template.split("@")
        )
        while (
            label is None and re.split("[-_]", mention)[0] in WORD_CLASSES["key_prefix"]
        ):
            mention = self._make(generator_name)
        if template in ("@", "{function} @"):
            opening, closing = self.choice(_ENCLOSURES)
            prefix = prefix + opening
            suffix = closing + suffix
        repeats = [(mention, "")]
        if generator_name in ("any_name", "full_name", "known_name", "capitals"):
            first, *_, last = mention.split() * 2
            inflected = last + "s" * (len(last) > 5)
            variants = [last, last, last.upper(), max(first, last, key=len), inflected]
            repeats += [*((variant, "") for variant in variants), (last, "'s")]
            mention = mention.upper() if self.random() < 0.15 else mention
        prefix = prefix.upper() if self.random() < 0.1 else prefix
        # Short lowercase words get no skip edges, so the tagger could not detect their repeats.
        is_plain = re.fullmatch(r"\w{1,5}|\w+( \w+)+", mention) and mention.islower()
        n_repeats = 0 if is_plain else self.choice([0, 0, 0, 0, 0, 1, 1, 2])
        repeats = [
            ("", *repeat, label) for repeat in self.choices(repeats, k=n_repeats)
        ]
        return [(prefix, mention, suffix, label), *repeats]

    def _fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            text = self._make(match[1].lower())
            return text if match[1].islower() else text.capitalize()

        return re.sub(r"\{(\w+)\}", expand_placeholder, template)

    def _make(self, name: str) -> str:
        if name in WORD_CLASSES:
            return self.choice(WORD_CLASSES[name])
        return (
            self._fill(self.choice(_FORMS[name]))
            if name in _FORMS
            else getattr(self, name)()
        )

    def _filler(self, n_words: int, noisy: bool) -> str:
        """Generate filler words to place between mentions.

        Words adjacent to a mention are not capitalised, as they would look like part of a name.
        """
        text = ""
        for i in range(n_words):
            capitalise = text[-2:].strip() in (".", "!", "?") and i < n_words - 1
            opening, closing = (
                self.choice(_ENCLOSURES) if self.random() < 0.2 else ("", "")
            )
            word = self._fill("{Filler}" if capitalise else "{filler}")
            text += opening + word + closing + self._separator(noisy)
        return text

    def _separator(self, noisy: bool) -> str:
        separator = self.choice(_SEPARATORS)
        return (
            separator[:-1] + self.symbol() * self.randint(2, 3) + separator[-1]
            if noisy
            else separator
        )

    def _symbols(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        return self._symbols(
            string.ascii_lowercase, 3, self.choice([6, 10, 10, 10, 10, 26])
        )

    def syllable(self) -> str:
        return self._symbols(string.ascii_lowercase, 1, 2)

    def initial(self) -> str:
        return self.choice(string.ascii_uppercase)

    def symbol(self) -> str:
        return self.choice("--__..//++!#$%&*@:")

    def digits(self) -> str:
        return self._symbols(string.digits, 1, 4)

    def stutter(self) -> str:
        word = self._fill(
            self.choice(["{Filler}", "{Filler}", "{Given_name}", "{filler}"])
        )
        return " ".join([word] * self.randint(2, 7))

    def figures(self) -> str:
        numbers = [self.digits() for _ in range(self.choice([1, 1, 2, 3, 8]))]
        return self.choice(" .-/:,").join(numbers)

    def digit_groups(self) -> str:
        n_groups = self.choice([1, 1, 2, 3, 3, 5, 6])
        length_range = (7, 22) if n_groups == 1 else (2, 5)
        groups = [self._symbols(string.digits, *length_range) for _ in range(n_groups)]
        country_code = self._symbols(string.ascii_uppercase, 0, self.choice([0, 2]))
        return (
            country_code
            + self.choice("- ").join(groups)
            + self.choice(["", "", "", self.initial()])
        )

    def short_secret(self) -> str:
        return self._symbols(self.choice([*_ALPHABETS, string.digits]), 4, 16)

    def long_secret(self) -> str:
        return self._symbols(self.choice(_ALPHABETS + _BASE64_ALPHABETS), 16, 64).strip(
            "+/-_."
        )

    def prefixed_key(self) -> str:
        body = self._symbols(self.choice([*_ALPHABETS, string.ascii_lowercase]), 16, 40)
        middle = self.choices([self.word(), self.digits() * 3], k=self.randint(0, 2))
        return self.choice("-_").join([self._make("key_prefix"), *middle, body])
