"""Command line: run one job from an input folder of tables to an output folder.

    python -m troupe cast_experience --input /data/tables --output /data/out
    python -m troupe author_activity --input /data/feed --output /data/out --checkpoint /shared/ckpt

Batch jobs write their result (and side outputs, where the job has them) as Parquet
below ``--output``. Stream jobs read ``--input`` as a folder of posts files, keep their
progress in ``--checkpoint`` and run until the input is drained (``--trigger
available_now``, the default) or, with an interval such as ``--trigger '2 seconds'``,
until stopped. Streams of running totals write what each batch changed; the job of the same
name with ``_table`` added makes the current table from that folder, at any time:

    python -m troupe author_posting_totals_table --input /data/out --output /data/tables
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from troupe.plans import (
    catalog, concordance, corpus, directory, feed, graph, language, library, mentions, misprints, quality, roster, search, topics,
)
from troupe.session import JOB_SETTINGS
from troupe.sources.tables import TABLE_FORMAT_KEY
from troupe.streaming import jobs as stream_jobs
from troupe.streaming.draw import run_prize_draw
from troupe.streaming.messages import load_keywords
from troupe.streaming.replies import run_mention_replies
from troupe.streaming.rising import run_rising_words

# Batch results: name -> function of (spark, input folder) returning the result.
RESULTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "film_credits": catalog.film_credits,
    "series_credits": catalog.series_credits,
    "film_cast_entries": catalog.film_cast_entries,
    "credits_per_person": catalog.credits_per_person,
    "credit_person_counts": catalog.credit_person_counts,
    "cast_experience": catalog.cast_experience,
    "series_cast_experience": catalog.series_cast_experience,
    "titles_per_person": catalog.titles_per_person,
    "titles_per_person_seeded": catalog.titles_per_person_seeded,
    "all_film_titles": catalog.all_film_titles,
    "title_parts_per_person": catalog.title_parts_per_person,
    "film_title_parts": catalog.film_title_parts,
    "cross_catalog_credit_parts": catalog.cross_catalog_credit_parts,
    "all_credits": catalog.all_credits,
    "shared_credit_pairs": catalog.shared_credit_pairs,
    "people_in_both_catalogs": catalog.people_in_both_catalogs,
    "performer_title_strings": catalog.performer_title_strings,
    "cast_experience_by_work": catalog.cast_experience_by_work,
    "credits_per_person_id": catalog.credits_per_person_id,
    "top_performers_by_credits": catalog.top_performers_by_credits,
    "roster_rejects": roster.roster_rejects,
    "roster_count_histogram": roster.roster_count_histogram,
    "roster_vs_credits": roster.roster_vs_credits,
    "roster_duplicate_lines": roster.roster_duplicate_lines,
    "dangling_cast_ids": quality.dangling_cast_ids,
    "redelivery_report": feed.redelivery_report,
    "performers_without_credits": quality.performers_without_credits,
    "title_claim_mismatches": quality.title_claim_mismatches,
    "namesake_groups": quality.namesake_groups,
    "cast_size_stats": quality.cast_size_stats,
    "duplicate_work_titles": quality.duplicate_work_titles,
    "book_tokens": corpus.book_tokens,
    "top_words": corpus.top_words,
    "word_frequencies_per_book": corpus.word_frequencies_per_book,
    "top_words_per_book": corpus.top_words_per_book,
    "bigram_frequencies": corpus.bigram_frequencies,
    "book_line_stats": corpus.book_line_stats,
    "normalized_word_frequencies": corpus.normalized_word_frequencies,
    "word_tfidf_per_book": corpus.word_tfidf_per_book,
    "approx_vocabulary_size": corpus.approx_vocabulary_size,
    "approx_heavy_words": corpus.approx_heavy_words,
    "costar_components": graph.costar_components,
    "separation_from_person": graph.separation_from_person,
    "costar_closeness": graph.costar_closeness,
    "similar_casts": graph.similar_casts,
    "post_topic_clusters": topics.post_topic_clusters,
    "word_vectors": topics.word_vectors,
    "mention_influence": mentions.mention_influence,
    "concordance": concordance.concordance,
    "title_mentions": search.title_mentions,
    "likely_misprints": misprints.likely_misprints,
}

# Current tables of streams that record changes: name -> function of (spark, the stream's output folder).
TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "author_posting_totals_table": lambda spark, changes: stream_jobs.read_latest(spark, changes, ["user_id"]),
    "new_authors_per_minute_table": lambda spark, changes: feed.new_authors_from_first_posts(stream_jobs.read_latest(spark, changes, ["user_id"])),
    "author_sessions_table": stream_jobs.read_sessions,
    "stream_word_counts_table": lambda spark, changes: stream_jobs.read_latest(spark, changes, ["word"]),
    "mention_counts_table": lambda spark, changes: stream_jobs.read_latest(spark, changes, ["user_id", "handle"]),
}

# Batch jobs with side outputs: name -> function of (spark, input folder, output folder).
WRITERS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "cross_catalog_credits": catalog.write_cross_catalog,
    "credit_tuples_text": catalog.write_credit_tuples,
    "roster_parse": roster.write_roster,
    "most_prolific": roster.write_most_prolific,
    "catalog_validation": quality.write_catalog_validation,
    "word_frequencies": corpus.write_word_frequencies,
    "post_language_classifier": language.write_language_labels,
    "catalog_search_index": search.write_search_index,
    "corpus_import": library.write_books,
}

STREAMS = (
    "author_activity", "window_top_authors", "post_log", "tracked_posts", "deduplicated_posts",
    "late_post_report", "stream_word_counts", "author_posting_totals", "author_window_chars",
    "author_window_message_count", "author_window_text", "tumbling_author_chars", "account_activity",
    "term_hits_per_minute", "hashtag_trends", "approx_distinct_authors_per_minute",
    "arrival_delay_percentiles", "author_minute_counts", "new_authors_per_minute", "author_sessions",
    "mention_replies", "mention_counts", "posts_matching_all_terms", "rising_words", "prize_draw",
)


def run_stream(spark: SparkSession, name: str, source: str, output: str, checkpoint: str, trigger: str,
               terms_dir: str | None, keywords: list[str]) -> list:
    kw = {"trigger": trigger}
    if name == "author_activity":
        return list(stream_jobs.run_author_activity(spark, source, output, checkpoint, keywords, **kw))
    if name == "window_top_authors":
        return [stream_jobs.run_author_activity(spark, source, output, checkpoint, keywords, top=10, **kw)[0]]
    if name == "post_log":
        return [stream_jobs.run_post_log(spark, source, output, checkpoint, **kw)]
    if name in ("tracked_posts", "posts_matching_all_terms"):
        words = keywords or (load_keywords(spark, terms_dir) if terms_dir else [])
        every = name == "posts_matching_all_terms"
        return [stream_jobs.run_tracked_posts(spark, source, output, checkpoint, words, every, **kw)]
    if name == "mention_counts":
        return [stream_jobs.run_mention_counts(spark, source, output, checkpoint, **kw)]
    if name == "deduplicated_posts":
        return [stream_jobs.run_deduplicated_posts(spark, source, output, checkpoint, **kw)]
    if name == "late_post_report":
        return [stream_jobs.run_late_post_report(spark, source, output, checkpoint, **kw)]
    if name == "stream_word_counts":
        return [stream_jobs.run_stream_word_counts(spark, source, output, checkpoint, **kw)]
    if name == "author_posting_totals":
        return [stream_jobs.run_author_posting_totals(spark, source, output, checkpoint, **kw)]
    if name in ("author_window_chars", "author_window_message_count"):
        return [stream_jobs.run_window_scores(spark, source, output, checkpoint, **kw)]
    if name == "account_activity":
        return [stream_jobs.run_window_scores(spark, source, output, checkpoint, key="user_id", finish=feed.rank_accounts, **kw)]
    if name == "tumbling_author_chars":
        return [stream_jobs.run_window_scores(spark, source, output, checkpoint, slide=None, **kw)]
    if name == "new_authors_per_minute":
        return [stream_jobs.run_first_posts(spark, source, output, checkpoint, **kw)]
    if name == "author_sessions":
        return [stream_jobs.run_author_sessions(spark, source, output, checkpoint, **kw)]
    if name == "author_window_text":
        return [stream_jobs.run_window_texts(spark, source, output, checkpoint, **kw)]
    if name == "mention_replies":
        return [run_mention_replies(stream_jobs.read_posts_stream(spark, source), output, checkpoint, trigger)]
    if name == "rising_words":
        return run_rising_words(spark, source, output, checkpoint, **kw)
    if name == "hashtag_trends":
        build = lambda p: feed.top_hashtags(feed.hashtag_counts_of(p))
        return [stream_jobs.run_minute_aggregate(spark, source, output, checkpoint, build, "5 minutes", "window_start", **kw)]
    words = keywords or (load_keywords(spark, terms_dir) if terms_dir else [])
    if name == "prize_draw":
        run_prize_draw(spark, source, output, checkpoint, words)
        return []
    builds = {
        "approx_distinct_authors_per_minute": feed.distinct_authors_of,
        "arrival_delay_percentiles": feed.delay_percentiles_of,
        "author_minute_counts": feed.author_minute_counts_of,
        "term_hits_per_minute": lambda p: feed.term_hits_of(p, words),
    }
    return [stream_jobs.run_minute_aggregate(spark, source, output, checkpoint, builds[name], **kw)]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="troupe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*RESULTS, *TABLES, *WRITERS, *STREAMS, "person_directory", "find_works"]))
    parser.add_argument("--input", required=True, help="folder of tables, or of posts files for streams")
    parser.add_argument("--output", required=True, help="folder for results")
    parser.add_argument("--checkpoint", help="stream checkpoint folder (default: _checkpoint below the output, so a repeated call goes on where the last one ended)")
    parser.add_argument("--trigger", default="available_now")
    parser.add_argument("--terms", help="folder holding track_terms.parquet, for keyword streams")
    parser.add_argument("--keyword", action="append", default=[], help="keyword to track, or word to find (repeatable)")
    parser.add_argument("--text-lines", action="store_true", help="read plain text files instead of a table")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet", help="input table or feed file format")
    parser.add_argument(
        "--shuffle-partitions", type=int,
        help="partitions of each shuffle before adaptive coalescing (size it to input bytes / ~200 MB)",
    )
    parser.add_argument("--roster", help="folder of roster text files for person_directory (default: the roster_lines table)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"troupe-{args.job}")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set(TABLE_FORMAT_KEY, args.format)
    out = args.output.rstrip("/")
    if args.job in ("word_frequencies", "roster_parse", "most_prolific") and args.text_lines:
        WRITERS[args.job](spark, args.input, out, text_lines=True)
    elif args.job == "person_directory":
        directory.write_person_directory(spark, args.input, out, args.roster)
    elif args.job == "find_works":
        search.find_works(spark, args.input, args.keyword).write.mode("overwrite").parquet(f"{out}/find_works")
    elif args.job in WRITERS:
        WRITERS[args.job](spark, args.input, out)
    elif args.job in RESULTS | TABLES:
        (RESULTS | TABLES)[args.job](spark, args.input).write.mode("overwrite").parquet(f"{out}/{args.job}")
    else:
        checkpoint = args.checkpoint or f"{out}/_checkpoint/{args.job}"
        for query in run_stream(spark, args.job, args.input, out, checkpoint, args.trigger, args.terms, args.keyword):
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

