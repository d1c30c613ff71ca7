"""Operators that prepare text corpora for language-model training.

They cover scoring and filtering documents, finding near copies, searching
vectors, tokenising and packing. Nothing else in the library imports this
package.
"""
