"""Made-up findings of a secret scan with known truth, to learn from where no reviewed ones exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noema import session

# Values, from 64 hexadecimal digits ``h`` that differ from row to row.
VALUES = {
    "hex": "substr(h, 1, 40)", "hex32": "substr(h, 1, 32)", "base64": "base64(unhex(substr(h, 1, 60)))",
    "key": "concat('pk_', translate(base64(unhex(substr(h, 1, 36))), '+/', 'Xy'))",
    "password": "concat(initcap(translate(substr(h, 1, 5), '0123456789', 'ghijklmnop')), substr('!?$%&*#@', 1 + ascii(h) % 8, 1), ascii(substr(h, 7)), substr(h, 9, 2))",
    "uuid": "concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))",
    "number": "translate(substr(h, 1, 16), 'abcdef', '123456')",
    "words": "concat_ws('-', w1, w2, w3, ascii(h))", "camel": "concat(w1, initcap(w2), initcap(w3), ascii(h))",
    "setting": "concat('${', upper(w1), '_', upper(w2), '}')", "placeholder": "concat('your-', w1, '-', w2, '-here')", "word": "w1",
}
WORDS = "user service account example region backup default network session customer release storage".split()
GIVEN = [
    '{w1} token = "{}" in the {w2}', "API_KEY={} {w1}", '"secret": "{}", "{w1}": 1', "password: {} for {w1}", "Authorization: Bearer {}",
    "db_password='{}'", "https://{w1}.example.com/?access_key={}&page=2", 'private_key = "{}"', "the credential {} opens the {w1}",
]
PUBLIC = [
    "commit {} fixes the {w1}", "sha1 checksum of {w1}: {}", 'etag = "{}" for the {w1}', "request {} failed in {w1}", "order {} of {w1} came",
    "card {} for {w1}", "build {} of {w1} {w2}", 'version: "{}"', "id={} {w1}",
]
ANYWHERE = ["the {w1} {w2} was given {} yesterday", "see {} in the {w1}", "{w1} {} {w2}", '"{}"', "{w1}: {}", "use {}, then {w1}"]
CODE = ["src/app.py", "deploy/env", "config.json", "mail", "web", "server.log"]
HARMLESS = ["tests/fixtures", "examples/app", "docs/index"]
KEYS, NUMBERS = ["hex", "hex32", "base64", "key"], ["number", "uuid"]
NO_KEYS = ["words", "camel", "setting", "placeholder", "word"]
# Where values stand, what they are, where the texts come from, and whether the values are secrets.
FORMS = [
    (GIVEN, [*KEYS, "password"], CODE, True), (ANYWHERE, ["base64", "key"], CODE, True), (PUBLIC, [*KEYS, *NUMBERS], [*CODE, *HARMLESS], False),
    ([*GIVEN, *ANYWHERE], NO_KEYS, [*CODE, *HARMLESS], False), (ANYWHERE, [*NUMBERS, *NO_KEYS], [*CODE, *HARMLESS], False), (GIVEN, KEYS, HARMLESS, False),
]


def made_up_findings(spark: SparkSession, per_form: int = 600) -> DataFrame:
    """``text, path, secret``: ``per_form`` texts of each of the ``FORMS``, with the secret in them or null.

    Some differ in nothing but the words nearby, as an access token and a commit id do.
    """
    rows = spark.range(per_form * len(FORMS)).select((F.col("id") % len(FORMS)).alias("form"), F.sha2(F.col("id").cast("string"), 256).alias("h"))

    def drawn(choices: list[str], n: int) -> Column:
        return F.get(F.array(*map(F.lit, choices)), F.conv(F.substr(F.sha2("h", 256), F.lit(1 + 4 * n), F.lit(4)), 16, 10).cast("int") % len(choices))

    def of_form(part: int, n: int) -> Column:
        return F.coalesce(*[F.when(F.col("form") == i, drawn(form[part], n)) for i, form in enumerate(FORMS)])

    rows = rows.select("*", *[drawn(WORDS, n).alias(f"w{n}") for n in (1, 2, 3)], of_form(0, 4).alias("text"), of_form(1, 5).alias("kind"), of_form(2, 6).alias("path"))
    value = F.coalesce(*[F.when(F.col("kind") == kind, F.expr(made)) for kind, made in VALUES.items()])
    is_secret = F.get(F.array(*[F.lit(form[3]) for form in FORMS]), F.col("form").cast("int"))
    text = F.replace(F.replace("text", F.lit("{w1}"), F.col("w1")), F.lit("{w2}"), F.col("w2"))
    # Worked out here, since Spark would copy these long expressions into every plan that reads the rows.
    return session.pin(rows.select(F.replace(text, F.lit("{}"), value).alias("text"), "path", F.when(is_secret, value).alias("secret")))
