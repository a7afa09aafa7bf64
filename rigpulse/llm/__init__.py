"""Operators for preparing text corpora to train language models, all running as Spark jobs.

Every operator takes DataFrames and column values documented in its module and works on whole texts and all rows.
:mod:`rigpulse.llm.queries` applies each of them to a folder of tables.
"""
