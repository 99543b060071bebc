"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents. Nothing else in the
package imports this subpackage.
"""
