"""Invented texts with and without a credential, to train the secret scan where no reviewed findings are at hand.

Every credential here is drawn at random; none was ever in use.
"""

from __future__ import annotations

import base64
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.common_words import ALL_COMMON_WORDS

SCHEMA = "text string, source string, secret string"
SYLLABLES = "an be ch de er ge hi in ko la me no or pa re si to un ver zu".split()
NOUNS = "monkey dragon summer master winter orange coffee river sunshine football harbour letter".split()
NAMES = "token access_token api_key apikey API-KEY password DB_PASSWD pwd secret client_secret private_key credential auth".split()
SYMBOLS = "!#$%&*?;,(^~"
PATHS = ["web", "forum", "src/app.py", "config/prod.env", "tests/test_login.py", "docs/setup.md", None]


def _hex(rnd: random.Random) -> str:
    return rnd.randbytes(rnd.choice([16, 20, 20, 32])).hex()


def _mixed(rnd: random.Random) -> str:
    return "".join(rnd.choices(string.ascii_letters + string.digits, k=rnd.randint(20, 48)))


def _encoded(rnd: random.Random) -> str:
    return base64.b64encode(rnd.randbytes(rnd.randint(18, 48))).decode()


def _word(rnd: random.Random) -> str:
    return "".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4)))


def _long_word(rnd: random.Random) -> str:
    return "".join(rnd.choices([*SYLLABLES, *(w for w in ALL_COMMON_WORDS if w.isascii())], k=rnd.randint(10, 16)))


def _password(rnd: random.Random) -> str:
    if rnd.random() < 0.4:
        return rnd.choice(NOUNS) + str(rnd.randint(1, 9999))
    own = rnd.choices(string.ascii_letters + string.digits, k=rnd.randint(4, 14)) + rnd.choices(SYMBOLS, k=rnd.randint(1, 5))
    rnd.shuffle(own)
    return rnd.choice(string.ascii_letters) + "".join(own) + rnd.choice(string.digits)


def _phrase(rnd: random.Random) -> str:
    return f"{rnd.choice(NOUNS)} {_word(rnd)} {rnd.randint(10, 9999)} {rnd.choice(SYMBOLS)}"


def _secret(rnd: random.Random) -> tuple[str, str]:
    """A credential and the words that hold it."""
    kind = rnd.random()
    if kind < 0.1:
        value = rnd.choice([_mixed, _encoded])(rnd)
        return value, rnd.choice(["{}", "use {} here", "'{}'", "Authorization: Bearer {}", "login with {}"]).format(value)
    if kind < 0.35:
        value = rnd.choice([_password, _phrase, lambda r: r.choice(NOUNS), _password])(rnd)
        quote = rnd.choice("\"'")
    else:
        value = rnd.choice([_hex, _hex, _mixed, _encoded, _password])(rnd)
        quote = rnd.choice(["", '"', '"', "'"])
    sign = rnd.choice([" = ", "=", ": ", '": ' if quote else ": ", " := "])
    return value, f"{rnd.choice(NAMES)}{sign}{quote}{value}{quote}"


def _harmless(rnd: random.Random) -> str:
    """Words with a string that looks like a credential and is none."""
    name, word = rnd.choice(NAMES), _word(rnd)
    return rnd.choice(
        [
            lambda: f"{rnd.choice(['commit', 'checksum:', 'revision', 'sha1 digest', 'see', 'id'])} {_hex(rnd)}",
            lambda: f"uuid {uuid.UUID(int=rnd.getrandbits(128))}",
            lambda: _long_word(rnd),
            lambda: _long_word(rnd).capitalize() + ".",
            lambda: f"{_word(rnd)}.{_word(rnd)}.{rnd.randint(1, 99)}@mail{rnd.randint(1, 9)}.example.com",
            lambda: f"www.{_word(rnd)}.org/{_word(rnd)}/{_word(rnd)}/{rnd.randint(1, 2030)}/{_word(rnd)}.html",
            lambda: f"/usr/share/{_word(rnd)}/{_word(rnd)}_{_word(rnd)}/{_word(rnd)}.txt",
            lambda: "_".join(_word(rnd) for _ in range(8)),
            lambda: rnd.choice("-_.=") * rnd.randint(20, 60),
            lambda: "".join(rnd.choices(string.digits, k=rnd.randint(20, 30))),
            lambda: f"{name} = {rnd.choice(['None', 'null', 'nil', 'str', 'false', 'undefined'])}",
            lambda: f"{name} = {word}_{rnd.choice(NOUNS)}({_word(rnd)})",
            lambda: f"{name} = {rnd.choice(['${%s}', '<%s>', '{{%s}}', '%%(%s)s']) % word.upper()}",
            lambda: f'{name}: "{rnd.choice("*xX.") * rnd.randint(3, 20)}"',
            lambda: f"{name}: {word} {_word(rnd)} {_word(rnd)}",
        ]
    )()


def invented_findings(spark: SparkSession, rows: int = 8_000, seed: int = 11) -> DataFrame:
    """``text, source, secret``: ``rows`` short texts, half of them with a credential (else null in ``secret``)."""
    rnd = random.Random(seed)
    made = []
    for i in range(rows):
        secret, core = _secret(rnd) if i % 2 else (None, _harmless(rnd))
        words = [" ".join(_word(rnd) for _ in range(rnd.randint(0, 6))) for _ in range(2)]
        if rnd.random() < 0.2:
            words[0] += f" {_word(rnd)}@mail.example.com {_word(rnd)}"
        made.append((f"{words[0]} {core} {words[1]}".strip(), rnd.choice(PATHS), secret))
    return spark.createDataFrame(made, SCHEMA)
