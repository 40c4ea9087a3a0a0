"""Training findings for the secret filter where nobody has labelled any.

In the documents' own text, findings whose form leaves no doubt are secrets, and those with a sign of
being harmless are false positives. The others stay without a label. Both kinds are also made up
around the documents' words, in forms that the documents lack. The filter does not see the two signs
that decide most labels, so it has to learn what secrets look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cladewise.llm.secrets import ASSIGNMENT, DICTIONARY, KNOWN, candidates

#: What stands before a harmless hash or number.
CHECKED = r"(?i)\b(?:commit|revision|checksum|digest|etag|md5|sha-?[0-9]+)\b\W*$"
#: Made up: `letters` is a random-looking string of 44 letters and digits, `word` a word of the document.
SECRETS = {
    "service key": "concat('GITHUB=ghp_', left(letters, 36), ' in the settings')",
    "assigned hash": "concat('use api_key: \"', md5(text), '\" here')",
    "capitals": "concat('SET TOKEN = \"', upper(sha1(text)), '\" FIRST')",
    "short": "concat('log in with PASSWORD=', left(letters, 6 + doc_id % 9), ' today')",
    "signs": "concat('the password: ', left(letters, 4), '&', right(letters, 3), '! works')",
    "word": "concat('db password=', initcap(word), doc_id % 97, element_at(array('!', '&3', '@x', '', '#'), int(doc_id % 5) + 1), ' for now')",
    "no digits": "concat('client secret = \"', translate(letters, '0123456789', 'qwertzuiop'), '\" is set')",
    "phrase": "concat('passphrase: \"', word, ' ', reverse(word), ' ', left(letters, 5), '\" opens it')",
}
HARMLESS = {
    "commit": "concat('see commit ', sha1(text), ' for it')",
    "digest": "concat('archive digest sha256: ', sha2(text, 256), ' checked')",
    "file": "concat('load /static/images/', md5(text), '.png from there')",
    "order": "concat('your order number ', lpad(abs(xxhash64(text)), 18, '7'), ' is on its way')",
    "name": "concat('open user_profile_page_template_', doc_id, ' next')",
    "placeholder": "concat('set token = \"your_example_api_token_', doc_id, '\" first')",
    "plain word": "concat('the key: ', lower(word), ' and more')",
    "no value": "concat('password: ', element_at(array('required', 'none', 'string', 'null', 'default'), int(doc_id % 5) + 1), ' as before')",
    "variable": "concat('password=${', upper(word), '_PASSWORD} from the environment')",
}


def own_label() -> Column:
    """1 for findings that must be secrets, 0 for those with a sign of being harmless, null for the rest."""
    value, before = F.col("value"), F.col("before")
    mixed = value.rlike("[0-9]") & value.rlike(r"\p{L}") & ~F.lower(value).rlike("|".join(DICTIONARY))
    assigned = before.rlike(ASSIGNMENT + "[\"']?$")
    return F.when(value.rlike(KNOWN) | (assigned & mixed), 1).when(~assigned & (value.rlike("^[0-9]+$") | before.rlike(CHECKED)), 0)


def made_findings(docs: DataFrame) -> DataFrame:
    """Findings in made-up texts, with their labels."""
    letters = F.expr("translate(base64(unhex(sha2(text, 256))), '+/=', 'xYz')")
    word = F.expr("coalesce(nullif(regexp_extract(text, '([A-Za-z]{5,12})', 1), ''), 'river')")
    kinds = [F.struct(F.lit(label).alias("label"), F.expr(text).alias("text")) for label, made in ((1, SECRETS), (0, HARMLESS)) for text in made.values()]
    texts = docs.withColumn("letters", letters).withColumn("word", word).select("source", F.explode(F.array(*kinds)).alias("made"))
    return candidates(texts.select("source", "made.*"), id_col="label", path_col="source").withColumn("label", F.col("id"))


def labelled_findings(docs: DataFrame, most_docs: int = 20000) -> DataFrame:
    """Findings of up to `most_docs` documents, picked by a hash of the id, with label 1 for secrets."""
    share = min(1.0, most_docs / max(1, docs.count()))
    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    own = candidates(some, path_col="source").withColumn("label", own_label())
    # One document in 16 makes up about as many findings as 20,000 documents have room for in training.
    return own.unionByName(made_findings(some.filter("doc_id % 16 = 0")).withColumn("id", F.lit(None).cast(own.schema["id"].dataType)))
