"""Jobs over user accounts and their password history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import joins
from quarry.sources.storage import reliable_checkpoint, run_folder, write_table
from quarry.sources.tables import table
from quarry.streaming.snapshots import commit_version, last_commit, read_version

VERSIONS_SCHEMA = "user_id bigint, versions array<struct<changed_at: timestamp, pw: string>>"


def _mails(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "user_mails")


def _passwords(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "user_passwords")


def user_password_lookup(spark: SparkSession, folder: str) -> DataFrame:
    lookup = joins.left_outer_lookup(_mails(spark, folder), _passwords(spark, folder).select("user_id", "pw"), "user_id")
    return lookup.select("user_id", "email", "pw", "matched").orderBy("user_id")


def pwned_and_safe_users(spark: SparkSession, folder: str) -> DataFrame:
    """One left outer lookup split into pwned and safe lists; both lists are written."""
    lookup = joins.left_outer_lookup(_mails(spark, folder), _passwords(spark, folder).select("user_id", "pw"), "user_id")
    labelled = lookup.select(
        "user_id", "email", "pw", F.when(F.col("matched"), "pwned").otherwise("safe").alias("status")
    )
    out = run_folder(spark, "pwned_and_safe_users")
    written = write_table(labelled, f"{out}/lookup", partition_by=["status"])
    write_table(written.where(F.col("status") == "pwned").select("user_id", "email", "pw"), f"{out}/pwned")
    write_table(written.where(F.col("status") == "safe").select("user_id", "email"), f"{out}/safe")
    return written.select("user_id", "email", "pw", "status").orderBy("user_id")


def pwned_users(spark: SparkSession, folder: str) -> DataFrame:
    rows = joins.matched_rows(_mails(spark, folder), _passwords(spark, folder).select("user_id", "pw"), "user_id")
    return rows.select("user_id", "email", "pw").orderBy("user_id")


def safe_users(spark: SparkSession, folder: str) -> DataFrame:
    rows = joins.unmatched_rows(_mails(spark, folder), _passwords(spark, folder), "user_id")
    return rows.select("user_id", "email").orderBy("user_id")


def orphan_password_rows(spark: SparkSession, folder: str) -> DataFrame:
    orphans = joins.keyed_rows_without_match(_passwords(spark, folder), _mails(spark, folder), "user_id")
    return orphans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("changed_at").alias("last_changed_at")
    )


def current_passwords(mails: DataFrame, history: DataFrame) -> DataFrame:
    """One row per existing account with history: the latest (changed_at, then greatest pw) version."""
    known = history.join(mails.select("user_id"), "user_id", "left_semi")
    # One shuffle by user: the window orders each user's few rows (latest change
    # first, then the greatest pw, null lowest) and counts their distinct versions.
    by_user = Window.partitionBy("user_id")
    latest_first = by_user.orderBy(F.desc("changed_at"), F.desc_nulls_last("pw"))
    ranked = known.select(
        "user_id", "pw", "changed_at",
        F.row_number().over(latest_first).alias("_r"),
        F.size(F.collect_set(F.struct("pw", "changed_at")).over(by_user)).cast("bigint").alias("n_versions"),
    )
    return ranked.where(F.col("_r") == 1).select("user_id", "pw", "changed_at", "n_versions")


def upsert_current_passwords(spark: SparkSession, mails: DataFrame, history: DataFrame, table_dir: str) -> DataFrame:
    """Merge new history rows into the current-password table, keyed by user_id.

    The table keeps each user's distinct versions, so history that is applied again
    changes nothing.  The latest version wins, of equally late ones the greatest pw.
    """
    commit = last_commit(spark, table_dir)
    previous = read_version(spark, commit, VERSIONS_SCHEMA)
    known = history.join(mails.select("user_id"), "user_id", "left_semi")
    incoming = known.groupBy("user_id").agg(F.collect_set(F.struct("changed_at", "pw")).alias("_new"))
    none = F.array().cast(VERSIONS_SCHEMA.split(" ", 3)[3])
    merged = previous.join(incoming, "user_id", "full").select(
        "user_id", F.array_union(F.coalesce("versions", none), F.coalesce("_new", none)).alias("versions"))
    data = commit_version(spark, table_dir, merged, (commit["version"] if commit else 0) + 1, "")
    latest = F.array_max("versions")
    return spark.read.schema(VERSIONS_SCHEMA).parquet(data).select(
        "user_id", latest["pw"].alias("pw"), latest["changed_at"].alias("changed_at"),
        F.size("versions").cast("bigint").alias("n_versions"))


def current_user_passwords(spark: SparkSession, folder: str) -> DataFrame:
    table_dir = run_folder(spark, "current_user_passwords")
    return upsert_current_passwords(spark, _mails(spark, folder), _passwords(spark, folder), table_dir)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_passwords(_mails(spark, folder), _passwords(spark, folder))


def _with_marks(text: str) -> Column:
    """The characters of a text between a start and an end mark; the marks are no single characters."""
    chars = F.when(F.length(text) > 0, F.split(F.col(text), "")).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(F.lit("start")), chars, F.array(F.lit("end")))


def _character_pairs(df: DataFrame) -> DataFrame:
    """``df`` with one row for each two neighbouring characters a and b of ``pw``, marks included."""
    marked = df.withColumn("_c", _with_marks("pw"))
    pair = F.transform(F.sequence(F.lit(1), F.size("_c") - 1), lambda i: F.struct(
        F.element_at("_c", i).alias("a"), F.element_at("_c", i + 1).alias("b")))
    return marked.select(*df.columns, F.inline(pair))


def account_password_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How risky each account's current password is: lines of the word list that equal it, accounts that share it, and its surprise in bits.

    The surprise is that of the password's neighbouring characters under the word list's
    pair frequencies (each raised by one); few bits mean easily guessed.  Each distinct password is rated once.
    """
    out = run_folder(spark, "account_password_risk")
    current = write_table(_current(spark, folder).where("pw is not null").select("user_id", "pw"), f"{out}/current")
    used = current.groupBy("pw").agg(F.count("*").alias("n_accounts"))
    listed = table(spark, folder, "password_lines").where("value is not null").groupBy(F.col("value").alias("pw")).agg(F.count("*").alias("n_lines"))
    listed = write_table(listed, f"{out}/listed")
    pairs = write_table(_character_pairs(listed).groupBy("a", "b").agg(F.sum("n_lines").alias("n")), f"{out}/pairs")
    after = pairs.groupBy("a").agg(F.sum("n").alias("n_a"))
    # All characters of the list and both marks; every character is followed by something.
    symbols = after.where("a <> 'start'").count() + 2
    surprise = F.log2((F.coalesce("n_a", F.lit(0)) + symbols) / (F.coalesce("n", F.lit(0)) + 1))
    bits = _character_pairs(used.select("pw")).join(pairs, ["a", "b"], "left").join(after, "a", "left").groupBy("pw").agg(F.sum(surprise).alias("bits"))
    rated = used.join(bits, "pw").join(listed, "pw", "left")
    return write_table(current.join(rated, "pw").select("user_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "n_accounts", "bits"), f"{out}/risk")


def users_with_listed_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose current password is in the word list, with how many list lines hold it."""
    listed = table(spark, folder, "password_lines").groupBy(F.col("value").alias("pw")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    current = reliable_checkpoint(_current(spark, folder).where(F.col("pw").isNotNull()))
    hits = joins.join_hot_keys(current, listed, "pw")
    return hits.join(_mails(spark, folder), "user_id").select("user_id", "email", "pw", "n_lines")


def shared_passwords(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder).where(F.col("pw").isNotNull())
    return current.groupBy("pw").agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") >= 2)


def email_domain(email) -> F.Column:
    """Lower-cased text after the last '@', surrounding white space removed; null without '@'."""
    after = F.substring_index(email, "@", -1)
    trimmed = F.regexp_replace(after, r"\A\s+|\s+\z", "")
    return F.when(F.instr(email, "@") > 0, F.lower(trimmed))


def email_domain_exposure(spark: SparkSession, folder: str) -> DataFrame:
    mails = _mails(spark, folder)
    with_pw = _passwords(spark, folder).select("user_id").distinct().withColumn("_pwned", F.lit(True))
    flagged = mails.join(with_pw, "user_id", "left").select(email_domain(F.col("email")).alias("domain"), "_pwned")
    counts = flagged.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_users"), F.count("_pwned").alias("n_pwned")
    )
    return counts.select("domain", "n_users", "n_pwned", (F.col("n_users") - F.col("n_pwned")).alias("n_safe"))


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
CURRENT_PASSWORDS_CTE = """
    known AS (SELECT p.* FROM user_passwords p WHERE p.user_id IN (SELECT user_id FROM user_mails)),
    cur AS (
        SELECT user_id, pw, changed_at FROM known
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, pw DESC NULLS LAST) = 1
    ),
    versions AS (SELECT user_id, count(*) AS n_versions FROM (SELECT DISTINCT user_id, pw, changed_at FROM known)
                 GROUP BY user_id)
"""

USER_PASSWORD_LOOKUP_SQL = """
    SELECT m.user_id, m.email, p.pw, p.user_id IS NOT NULL AS matched
    FROM user_mails m LEFT JOIN user_passwords p USING (user_id) ORDER BY m.user_id
"""

PWNED_USERS_SQL = """
    SELECT m.user_id, m.email, p.pw FROM user_mails m JOIN user_passwords p USING (user_id) ORDER BY m.user_id
"""

SAFE_USERS_SQL = """
    SELECT user_id, email FROM user_mails WHERE user_id NOT IN (SELECT user_id FROM user_passwords) ORDER BY user_id
"""

ORPHAN_PASSWORD_ROWS_SQL = """
    SELECT user_id, count(*) AS n_rows, max(changed_at) AS last_changed_at FROM user_passwords
    WHERE user_id NOT IN (SELECT user_id FROM user_mails) GROUP BY user_id
"""

CURRENT_USER_PASSWORDS_SQL = f"""
    WITH {CURRENT_PASSWORDS_CTE}
    SELECT cur.user_id, cur.pw, cur.changed_at, versions.n_versions FROM cur JOIN versions USING (user_id)
"""

SHARED_PASSWORDS_SQL = f"""
    WITH {CURRENT_PASSWORDS_CTE}
    SELECT pw, count(*) AS n_users FROM cur WHERE pw IS NOT NULL GROUP BY pw HAVING count(*) >= 2
"""

USERS_WITH_LISTED_PASSWORDS_SQL = f"""
    WITH {CURRENT_PASSWORDS_CTE},
    listed AS (SELECT value AS pw, count(*) AS n_lines FROM password_lines GROUP BY value)
    SELECT cur.user_id, m.email, cur.pw, listed.n_lines
    FROM cur JOIN listed USING (pw) JOIN user_mails m USING (user_id)
"""

EMAIL_DOMAIN_EXPOSURE_SQL = """
    WITH d AS (
        SELECT CASE WHEN instr(email, '@') > 0
                    THEN lower(regexp_replace(regexp_replace(split_part(email, '@', -1), '^\\s+', ''), '\\s+$', ''))
               END AS domain,
               user_id IN (SELECT user_id FROM user_passwords) AS pwned
        FROM user_mails
    )
    SELECT domain, count(*) AS n_users, count(*) FILTER (WHERE pwned) AS n_pwned,
           count(*) FILTER (WHERE NOT pwned) AS n_safe
    FROM d GROUP BY domain
"""

PWNED_AND_SAFE_USERS_SQL = """
    SELECT m.user_id, m.email, p.pw, CASE WHEN p.user_id IS NOT NULL THEN 'pwned' ELSE 'safe' END AS status
    FROM user_mails m LEFT JOIN user_passwords p USING (user_id) ORDER BY m.user_id
"""

ACCOUNT_PASSWORD_RISK_SQL = f"""
    WITH {CURRENT_PASSWORDS_CTE},
    texts AS (SELECT value AS t, count(*) AS n FROM password_lines WHERE value IS NOT NULL GROUP BY value),
    marked AS (SELECT n, ['start'] || regexp_extract_all(t, '(?s).') || ['end'] AS c FROM texts),
    moves AS (SELECT n, unnest(c[:-2]) AS a, unnest(c[2:]) AS b FROM marked),
    pairs AS (SELECT a, b, sum(n) AS n FROM moves GROUP BY ALL),
    firsts AS (SELECT a, sum(n) AS n FROM pairs GROUP BY a),
    size AS (SELECT count(*) + 2 AS v FROM firsts WHERE a <> 'start'),
    used AS (SELECT pw, count(*) AS n_accounts FROM cur WHERE pw IS NOT NULL GROUP BY pw),
    pw_marked AS (SELECT pw, ['start'] || regexp_extract_all(pw, '(?s).') || ['end'] AS c FROM used),
    pw_moves AS (SELECT pw, unnest(c[:-2]) AS a, unnest(c[2:]) AS b FROM pw_marked),
    rated AS (SELECT pw, sum(log2((coalesce(f.n, 0) + v) / (coalesce(p.n, 0) + 1))) AS bits
              FROM pw_moves m CROSS JOIN size LEFT JOIN pairs p USING (a, b) LEFT JOIN firsts f ON f.a = m.a GROUP BY pw)
    SELECT cur.user_id, coalesce(t.n, 0) AS n_lines, u.n_accounts, r.bits
    FROM cur JOIN used u USING (pw) JOIN rated r USING (pw) LEFT JOIN texts t ON t.t = cur.pw
"""
