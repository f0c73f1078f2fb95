"""DataFrame operators of the screening service.

Every operator takes DataFrames and returns a lazy DataFrame; none runs an action.
"""
