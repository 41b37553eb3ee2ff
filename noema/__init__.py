"""noema: explainable inference over large weighted lexical-semantic graphs, on Spark.

The library turns a crowd-built lexical network (terms, typed weighted links and raw
dump pages of its web front end) into clean node and edge tables, and answers whole
tables of questions "does term A stand in relation R to term B?" by deduction,
induction or two-hop transitivity, each answer carrying its proof.

Layout:

- ``sources``    reading the tables and the raw dump pages;
- ``functions``  column expressions (quote stripping, sense ids, folding, sentences);
- ``operators``  DataFrame-to-DataFrame transformations (graph, inference, parsing, reports);
- ``plans``      runnable jobs taking ``(spark, tables_dir)``, which read the tables,
                 write their outputs and return a DataFrame;
- ``streaming``  Structured Streaming versions of question answering and page ingest.
"""

__all__ = ["catalog", "session"]
