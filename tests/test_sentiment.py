"""Test sentiment polarity on plain English. The comments are synthetic and labelled by hand."""

from pyspark.sql.functions import col, signum

from clipyard.functions.sentiment import valence

POSITIVE_COMMENTS = """
I like this | loving it | I can't thank you enough | Can’t recommend this channel enough
not bad at all | it isn&#39;t boring for a second | I dont hate it | never disappoints
No, this is excellent | We really liked the ending | can't wait for part two | well done, Sam
beautifully explained | the funniest thing all week | works without problems | this made my day
I wouldn't call it confusing | not only useful but fun | never seen anything so beautiful
no doubt the best one yet | I didn't expect much but this is great | not mine 👍 | thanks!
couldn't agree more | no ads<br>great sound | enjoying every episode
"""
NEGATIVE_COMMENTS = """
not the best | nothing good here | I don't like this | this sucks | I did not like the music
isnt very helpful | I don't think it's funny | what a waste of time | hated every minute
bored after a minute | never seen anything so dull | not great, not good | I fell asleep
thanks for nothing | oh great, another advert | poorly edited | hardly impressive
wouldn't recommend | neither clever nor fun | no. just awful | not again 👎 | way too long
the ads ruined it | nothing but clickbait | <b>not</b> good
"""
NEUTRAL_COMMENTS = """
first | it looks like a cat | which camera is that? | not sure when this was filmed | no
who is here in March | sounds like part two | she said &quot;hello&quot; | I don't have a dog
"""


def test_valence_sign_matches_labelled_polarity(spark):
    expected = {
        comment.strip(): polarity
        for polarity, comments in (
            (1, POSITIVE_COMMENTS),
            (-1, NEGATIVE_COMMENTS),
            (0, NEUTRAL_COMMENTS),
        )
        for comment in comments.strip().replace("\n", "|").split("|")
    }
    expected["<i> " * 20_000 + "good"] = 1
    comments_df = spark.createDataFrame(
        [(comment,) for comment in expected], "text string"
    )
    assert (
        dict(comments_df.select("text", signum(valence(col("text")))).collect())
        == expected
    )
