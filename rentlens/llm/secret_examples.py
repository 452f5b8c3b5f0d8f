"""Synthetic training data for the secret tagger: corpus passages injected with random credentials and hard negatives.

Real secrets are rare, unlabelled and unsafe to store. The passages supply context and non-secret tokens; every
credential here is randomly generated and grants no access.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import bounded_sample

PASSAGE_CHARS = 240

# In the templates below, {a20} expands to 20 random characters from alphabet a, and {} to a credential.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
}
# Keys count as credentials in any context; passwords count only after a context keyword.
_KEY_TEMPLATES = (
    "{a24}",
    "{a32}",
    "{a48}",
    "{b40}",
    "{x32}",
    "{x40}",
    "{X32}",
    "{X40}",
    "AKIA{u16}",
    "ghp_{a36}",
    "sk-{a40}",
    "sk_live_{a24}",
    "xoxb-{d12}-{a24}",
    "AIza{a35}",
    "eyJ{a17}.eyJ{a30}.{a43}",
)
_PASSWORD_TEMPLATES = (
    "{a8}",
    "{a10}",
    "{a14}",
    "{l6}{d3}",
    "{u1}{l5}{d4}",
    "{l4}{d2}{l3}",
    "{a6}-{a6}",
)
_SECRET_CONTEXT_TEMPLATES = (
    "password: {}",
    "password is {}",
    "pwd={}",
    "passphrase '{}'",
    'secret = "{}"',
    'token = "{}"',
    "api key {}",
    "API_KEY={}",
    "Authorization: Bearer {}",
    '"client_secret": "{}"',
    "--password {}",
    "access key: {}",
    "private_key: {}",
    "credential {}",
    "DB_PASS={}",
)
# Strings that resemble secrets but should not be tagged.
_HARD_NEGATIVE_TEMPLATES = (
    "{l5}.{d2}@mail{d1}.example.com",
    "{d3}.{d2}.{d1}.{d3}",
    "+1 ({d3}) 555-{d4}",
    "20{d2}-0{d1}-1{d1}",
    "v{d1}.{d2}.{d1}",
    "https://example.org/{l6}/{d5}",
    "order {d9}",
    "{d13}",
    "#{x6}",
    "id={d6}",
    "width = {d3}",
    'name = "{l8}"',
    "{l22}",
    "the password is required",
    "password: none",
    "a token of thanks",
    "the secret of {l7}",
    "api key rotation",
    "getUserAccountSettings",
    "MAX_RETRY_COUNT",
    "sha256",
    "utf8",
    "x86_64",
    "model {u5}",
    "{l7}_{l5}.py",
    "{x8}-{x4}-{x4}-{x4}-{x12}",
)


def generate_synthetic_examples(
    docs: DataFrame, max_documents: int = 2000, max_examples: int = 3000
) -> DataFrame:
    """Generate about `max_examples` (text, spans) rows from at most `max_documents` documents.

    Span offsets are in code points.
    """
    sample = bounded_sample(
        docs.select(
            "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        ),
        max_documents,
    )
    examples_per_doc = max(max_examples // max(min(docs.count(), max_documents), 1), 1)
    seeded = sample.withColumn(
        "take", F.explode(F.sequence(F.lit(1), F.lit(examples_per_doc)))
    )
    seeded = seeded.withColumn("seed", F.xxhash64("doc_id", "take"))
    start = (
        F.pmod("seed", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )

    def inject_secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(
            {
                "text": pa.string(),
                "spans": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
            }
        )
        for batch in batches:
            examples = [
                _generate_example(row["passage"], random.Random(row["seed"]))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(examples, row_type))

    passages = seeded.select(
        "seed", F.substring("text", start, PASSAGE_CHARS).alias("passage")
    )
    return passages.mapInArrow(
        inject_secrets, "text string, spans array<struct<start: long, end: long>>"
    )


class _RandomFields(dict):
    def __init__(self, source: random.Random):
        self.source = source

    def __missing__(self, field: str) -> str:
        return "".join(self.source.choices(_ALPHABETS[field[0]], k=int(field[1:])))


def _generate_example(
    passage: str, source: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    def render_random_template(templates: tuple[str, ...]) -> str:
        return source.choice(templates).format_map(_RandomFields(source))

    words = passage.split(" ")
    for _ in range(2):
        words.insert(
            source.randint(0, len(words)),
            render_random_template(_HARD_NEGATIVE_TEMPLATES),
        )
    if source.random() < 0.3:
        return " ".join(words), []
    has_context = source.random() < 0.6
    secret = render_random_template(
        _PASSWORD_TEMPLATES if has_context and source.random() < 0.5 else _KEY_TEMPLATES
    )
    prefix, suffix = (
        source.choice(_SECRET_CONTEXT_TEMPLATES) if has_context else "{}"
    ).split("{}")
    insert_pos = source.randint(0, len(words))
    before = " ".join([*words[:insert_pos], prefix])
    after = " ".join([suffix, *words[insert_pos:]])
    return before + secret + after, [(len(before), len(before) + len(secret))]
