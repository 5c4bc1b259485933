"""Spark-native marketing and content analytics.

Turns web analytics hits, search performance exports, form-notification mail,
sales tracker sheets and stored keyword research into regional traffic
reports, content rankings, assistant referral attribution, search opportunity
scores, lead funnels, keyword research records and growth plans, for many
brands at once.
"""

__version__ = "0.1.0"
