"""Pipeline stages for a market run: ingest, clean, star, explore, infer, learn and serve.

Each stage reads only what upstream stages wrote to the workspace and overwrites its own outputs, so any
stage can be rerun independently.
"""
