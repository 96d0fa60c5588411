"""Synthetic training data for the secret tagger: random credentials and hard negatives embedded in corpus lines.

Real secrets should never be stored as training data, so every value comes from a seeded random generator.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from starmart.llm.crf import TrainingExample

_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "digit": string.digits,
    "lower": string.ascii_lowercase + "aeiou" * 3,
    "upper": string.ascii_uppercase + "AEIOU" * 3,
    "caps": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "_-",
    "symbol": "!#$%&*?",
    "stop": ".,",
}

# "{name}" expands to one of that name's choices, "{alphabet:min:max}" to random characters, and «» delimit a secret.
_CHOICES = {
    "secret_name": (
        "password",
        "passwd",
        "pwd",
        "db_password",
        "DB_PASSWORD",
        "secret",
        "client_secret",
        "SECRET_KEY",
        "token",
        "TOKEN",
        "access_token",
        "authToken",
        "api_key",
        "apiKey",
        "API_KEY",
        "x-api-key",
        "private_key",
        "credentials",
    ),
    "plain_name": (
        "name",
        "host",
        "user",
        "version",
        "path",
        "LOG_LEVEL",
        "{lower:3:9}",
        "{lower:3:6}_{lower:3:6}",
    ),
    "digest_name": (
        "commit",
        "sha256",
        "sha1",
        "md5",
        "checksum",
        "etag",
        "digest",
        "hash",
        "id",
        "request_id",
    ),
    "branded": (
        "AKIA{caps:16:16}",
        "ASIA{caps:16:16}",
        "ghp_{alnum:36:36}",
        "gho_{alnum:36:36}",
        "glpat-{url64:20:20}",
        "sk-{alnum:32:48}",
        "sk_live_{alnum:24:32}",
        "xoxb-{digit:11:12}-{digit:12:13}-{alnum:24:24}",
        "AIza{url64:35:35}",
        "hf_{alnum:34:34}",
        "npm_{alnum:36:36}",
        "{lower:2:4}_{alnum:28:40}",
        "eyJ{url64:17:40}.eyJ{url64:30:90}.{url64:43:43}",
    ),
    "random": (
        "{hex:24:64}",
        "{HEX:24:64}",
        "{alnum:16:48}",
        "{base64:40:40}",
        "{base64:42:42}==",
        "{branded}",
    ),
    "chosen": (
        "{upper:1:1}{lower:4:8}{digit:2:4}",
        "{lower:5:9}{digit:2:4}",
        "{alnum:4:7}{symbol:1:1}{alnum:4:7}",
        "{upper:1:1}{lower:4:7}{digit:1:3}{symbol:1:1}",
        "{alnum:10:15}",
    ),
    "value": ("{random}", "{random}", "{chosen}"),
    "secret": (
        '{secret_name} = "«{value}»"',
        "{secret_name} = '«{value}»'",
        "{secret_name}=«{value}»",
        "{secret_name}: «{value}»",
        '"{secret_name}": "«{value}»",',
        "export {secret_name}=«{value}»",
        "{secret_name} => '«{value}»'",
        "--{secret_name} «{value}»",
        "the {secret_name} is «{value}»",
        "my {secret_name} is «{random}»{stop:1:1}",
        "<{secret_name}>«{value}»</{secret_name}>",
        "Authorization: Bearer «{random}»",
        "Authorization: Basic «{base64:22:42}==»",
        "{lower:4:8}://{lower:3:8}:«{chosen}»@{lower:3:8}.example.com/{lower:3:6}",
        "https://{lower:3:8}.example.com/v1?{secret_name}=«{alnum:20:40}»&page={digit:1:2}",
        "«{branded}»",
        "«{branded}»{stop:1:1}",
        '"«{branded}»"',
        '{plain_name} = "«{branded}»"',
        "{lower:4:8}('«{branded}»')",
        "-----BEGIN PRIVATE KEY-----\n«{base64:64:64}»\n«{base64:64:64}»\n«{base64:64:64}»\n"
        "«{base64:18:58}==»\n-----END PRIVATE KEY-----",
    ),
    "uuid": ("{hex:8:8}-{hex:4:4}-{hex:4:4}-{hex:4:4}-{hex:12:12}",),
    "digest": ("{hex:32:32}", "{hex:40:40}", "{hex:64:64}", "{hex:7:12}", "{uuid}"),
    "ordinary": (
        "{digit:1:19}",
        "{digit:4:4}-{digit:2:2}-{digit:2:2}",
        "{digit:4:4}-{digit:2:2}-{digit:2:2}T{digit:2:2}:00:00Z",
        "{digit:1:3}.{digit:1:3}.{digit:1:3}.{digit:1:3}",
        "+{digit:1:2} ({digit:3:3}) {digit:3:3}-{digit:4:4}",
        "{lower:2:9}.{digit:1:2}@{lower:4:6}{digit:0:1}.example.com",
        "v{digit:1:1}.{digit:1:2}.{digit:1:2}",
        "{uuid}",
        "https://{lower:3:9}.example.org/{lower:2:9}/{digit:1:6}.html",
        "/{lower:3:9}{digit:0:1}/{lower:3:12}",
        "{lower:3:8}{upper:1:1}{lower:3:9}{upper:1:1}{lower:3:9}{digit:0:2}",
        "{lower:3:9}_{lower:3:9}_{lower:3:9}",
        "{upper:1:1}{lower:3:9}{upper:1:1}{lower:3:9}{upper:1:1}{lower:3:9}{upper:1:1}{lower:3:9}",
        "{upper:3:9}_{upper:3:9}_{upper:3:9}",
        "{upper:2:4}-{upper:2:4}-{digit:1:1}.{digit:1:1}",
        "{lower:10:40}",
        "{upper:1:1}{lower:10:30}",
        "{upper:8:30}{symbol:0:3}",
        "{lower:3:8}-{lower:3:8}-{lower:3:8}",
        "{lower:3:7}{digit:1:3}",
    ),
    "placeholder": (
        "None",
        "null",
        "true",
        '""',
        "${upper:5:12}",
        "<your-{lower:3:8}>",
        '"xxxxxxxxxxxxxxxx"',
        "********",
        "get_{lower:3:8}()",
        "os.environ['{upper:3:9}']",
        "self.{secret_name}",
        "config.{secret_name}",
    ),
    "setting": (
        '{plain_name} = "{ordinary}"',
        "{plain_name}: {ordinary}",
        '"{plain_name}": "{ordinary}",',
        "{plain_name}={ordinary}",
    ),
    "harmless": (
        "{ordinary}",
        "{ordinary}",
        "{ordinary}",
        "{ordinary}{stop:1:1}",
        "{setting}",
        "{digest_name} {digest}",
        "{digest_name}: {digest}",
        '{digest_name} = "{digest}"',
        '"{digest_name}": "{digest}",',
        "{secret_name} = {placeholder}",
        "{secret_name}: {placeholder}",
        "the {secret_name} is {lower:3:10}",
        "{secret_name} {lower:2:12}",
    ),
}

_WRAPPER_TEMPLATES = (*["%s"] * 12, "'%s'", '"%s"', "(%s)", "`%s`", "%s;", "%s.", "%s,")

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+):(\d+))?\}")
_CONTEXT_WORDS = 8


def make_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> list[TrainingExample]:
    """Generate ``count`` short examples, half with a secret. ``lines`` supplies the context and may be empty."""
    rng = Random(seed)
    tokenized_lines = [
        words for line in lines if (words := re.sub("[«»]", '"', line).split())
    ]

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder, rng.choice(_CHOICES[name])
            )
        return "".join(
            rng.choices(
                _ALPHABETS[name], k=rng.randint(int(min_length), int(max_length))
            )
        )

    def sample_prose() -> str:
        n_words = rng.randint(0, _CONTEXT_WORDS)
        if not tokenized_lines or rng.random() < 0.2:
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder, " ".join(["{lower:1:9}"] * n_words)
            )
        words = rng.choice(tokenized_lines)
        start = rng.randrange(len(words))
        return " ".join(words[start : start + n_words])

    def sample_settings() -> str:
        return _PLACEHOLDER_PATTERN.sub(
            expand_placeholder, "\n".join(["{setting}"] * rng.randint(0, 1))
        )

    examples = []
    for i in range(count):
        sample_context, separator = rng.choice(
            [
                (sample_prose, " "),
                (sample_prose, " "),
                (sample_prose, "\n"),
                (sample_settings, "\n"),
            ]
        )
        snippet = _PLACEHOLDER_PATTERN.sub(
            expand_placeholder,
            rng.choice(_WRAPPER_TEMPLATES) % ("{secret}" if i % 2 else "{harmless}"),
        )
        examples.append(
            _parse_marked_example(
                separator.join(
                    filter(None, [sample_context(), snippet, sample_context()])
                )
            )
        )
    return examples


def _parse_marked_example(marked_text: str) -> TrainingExample:
    text, secret_spans = b"", []
    for i, part in enumerate(map(str.encode, re.split("[«»]", marked_text))):
        if i % 2:
            secret_spans.append((len(text), len(text) + len(part)))
        text += part
    return TrainingExample(text, secret_spans)
