"""A seed dataset of labelled URLs, for filtering a crawl before any of its own URLs have been reviewed.

All URLs are synthetic and use a reserved domain. Allowed and blocked URLs share the same templates and differ only in
their topic, so that the topic is what a model learns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, conv, crc32, explode, lit, lower, printf

# Keywords that indicate gambling, adult, scam, piracy and auto-generated pages.
BLOCKED_TOPICS = """
    casino poker roulette jackpot slots betting freebets lottery porn xxx escort camgirls hookup viagra cialis pills
    payday quickcash giveaway airdrop clickbait replica warez keygen cracked torrent adserver popunder tracker redirect
    checkout unsubscribe""".split()
# Keywords that are typical of high-quality pages.
ALLOWED_TOPICS = """
    library museum university science history news journal research wiki docs manual tutorial recipes garden weather
    travel health medicine education government archive books poetry music software forum blog article essays physics
    language mathematics""".split()
# Each template takes a topic and a number.
URL_TEMPLATES = [
    "https://www.%1$s.example/",
    "https://%1$s%2$d.example/en/index.html",
    "http://best-%1$s.example/page/%2$d",
    "https://%1$s.portal.example/de/%2$d",
    "https://site%2$d.example/%1$s/",
    "https://www.home.example/fr/%1$s-%2$d.html",
]
TEMPLATE_NUMBERS = [7, 24, 365, 1980]
# Most site names carry no signal. Label this many meaningless names as allowed, so that unseen ones default to allow.
N_NEUTRAL_NAMES = 128


def generate_seed_labels(spark: SparkSession) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows for every combination of topic, template and number."""
    neutral_names = spark.range(N_NEUTRAL_NAMES).select(
        lower(conv(crc32(col("id").cast("string")), 10, 36))
    )
    topics = (
        spark.range(1)
        .select(explode(lit(BLOCKED_TOPICS + ALLOWED_TOPICS)).alias("topic"))
        .union(neutral_names)
    )
    combinations = topics.withColumn("shape", explode(lit(URL_TEMPLATES))).withColumn(
        "number", explode(lit(TEMPLATE_NUMBERS))
    )
    url = printf("shape", "topic", "number")
    return combinations.select(
        url.alias("url"), col("topic").isin(BLOCKED_TOPICS).alias("blocked")
    )
