"""Group links that refer to the same song so that their shares can be aggregated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.links import normalize_link
from songwire.operators.graphs import connected_components, relabel
from songwire.operators.lookup import join_lookup_table
from songwire.operators.pages import extract_page_fields
from songwire.schemas import SONG_TYPE
from songwire.sources.tables import read_for_parsing
from songwire.storage.scratch import checkpointed, checkpoint_with_metrics


def group_song_links(fetches: DataFrame) -> DataFrame:
    """Return each song link with its group's minimum URL and size.

    Links match if they differ only in query, fragment or trailing slash, or were ever seen with the
    same artist and title. Matching is transitive across any chain of reissues and renames.

    To avoid pairwise comparison, each base URL is represented by its minimum song name, or by
    itself if it has none. The resulting graph has an edge only where a base URL's name changed.
    """
    has_song_name = (F.col("artist") != "") & (F.col("song_title") != "")
    song_name = F.when(
        has_song_name, F.to_json(F.array(F.lower("artist"), F.lower("song_title")))
    )
    song_pages = checkpointed(
        extract_page_fields(fetches)
        .filter(F.col("type") == SONG_TYPE)
        .select(
            "url", normalize_link(F.col("url")).alias("base"), song_name.alias("name")
        )
        .distinct()
    )
    song_key = F.coalesce(F.min("name"), F.to_json(F.array("base")))
    song_key_lookup = checkpoint_with_metrics(
        song_pages.groupBy("base").agg(song_key.alias("song"))
    )
    keyed_pages = join_lookup_table(song_pages, song_key_lookup, ["base"])
    components = connected_components(keyed_pages.selectExpr("song AS a", "name AS b"))

    links = relabel(keyed_pages.select("url", "song").distinct(), "song", components)
    groups = links.groupBy("song").agg(
        F.min("url").alias("group_url"), F.count("*").alias("group_size")
    )
    return join_lookup_table(links, checkpoint_with_metrics(groups), ["song"]).drop(
        "song"
    )


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the fetched song links across URL variants, reissues and renames."""
    return group_song_links(read_for_parsing(spark, data_dir, "page_fetches"))
