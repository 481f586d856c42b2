"""The workplace study: attrition, and the association between access to support and low stress."""
