"""Training-data operators over documents, web pages and embeddings.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables of one folder.
"""
