"""Questions around a forecast: can its inputs be trusted, how good is it, what does it imply?"""
