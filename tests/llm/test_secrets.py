import random

from carelake.llm import secrets

SCHEMA = "doc_id long, text string, score int, label int"


def corpus(spark):
    rng = random.Random(4)
    words = "patient clinic doctor visit treatment discharge record section".split()
    rows = []
    for i in range(300):
        text = [rng.choice(words) for _ in range(12)] + ["".join(rng.choices(words, k=3)), "4539148803436467"]
        if i % 3 == 0:  # invented keys, in no use anywhere
            text.insert(5, "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)))
        if i % 3 == 1:
            text.insert(5, "password=" + "".join(rng.choices("0123456789abcdef", k=20)))
        rows.append((i, " ".join(text), 1, 0))
    odd = [(900, None, 1, 0), (901, "", 1, 0), (902, "x" * 100_000, 1, 0), (None, rows[0][1], 1, 0), rows[0]]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_finds_keys_and_drops_long_words(spark):
    got = secrets.find(corpus(spark)).collect()
    assert {r.doc_id for r in got} == {None, *(i for i in range(300) if i % 3 < 2)}
    assert len(got) == 202 and all(r.secret.startswith(("AKIA", "password=")) and r["at"] == 5 for r in got)


def test_tables_without_secrets(spark):
    docs = corpus(spark)
    assert secrets.find(docs.limit(0)).count() == 0
    assert secrets.find(docs.filter("doc_id % 3 = 2 and doc_id < 900")).count() == 0


def test_candidates_keep_their_surroundings(spark):
    docs = spark.createDataFrame([(1, "my  api\ntoken = 'abcdefghij0123456789' end", 0, 0)], SCHEMA)
    assert [tuple(r) for r in secrets.candidates(docs).collect()] == [
        (1, 4, "token =", "'abcdefghij0123456789'", "end", "abcdefghij0123456789")]


def test_every_value_of_a_word_is_a_candidate(spark):
    key = "ghp_" + "a1B2c3D4e5F6" * 3  # all keys and passwords here are invented
    texts = {1: f"https://api.example.com/v1/accounts/list?access_token={key}",
             2: f'{{"id":"0123456789abcdef0","token":"{key}","password":"Winter2024!"}}',
             3: 'password = "Winter2024!" and pwd: Summer,2023 then password=Autumn2022! or secret =Spring21',
             4: "the patient: admitted at 10:30 for a short stay", 5: ".a:" * 50_000}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], SCHEMA)
    found = {}
    for r in secrets.candidates(docs).orderBy("doc_id", "at").collect():
        found.setdefault(r.doc_id, []).append(r.candidate)
    assert found == {1: ["com/v1/accounts/list", f"access_token={key}"], 2: ["0123456789abcdef0", key, "Winter2024!"],
                     3: ["Winter2024!", "Summer", "password=Autumn2022!", "Spring21"]}
    named = {r.candidate: r.named for r in secrets.with_features(secrets.candidates(docs), []).collect()}
    assert named[f"access_token={key}"] == named[key] == named["Winter2024!"] == 1
    assert named["com/v1/accounts/list"] == named["0123456789abcdef0"] == 0


def test_dictionary_counts_every_document(spark):
    word = "translate(cast(id as string), '0123456789', 'abcdefghij') as text"
    once, again = spark.range(1000, 9000), spark.range(1000, 9000, 400)
    docs = once.union(again).selectExpr("id as doc_id", word)
    assert secrets.dictionary(docs, 20) == sorted(r.text for r in again.selectExpr(word).collect())
