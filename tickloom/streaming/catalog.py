"""Registry of streaming jobs, keyed by output table name."""

from tickloom.streaming import daily, minutes, strategies, training
from tickloom.streaming.base import TableStream

STREAMS: dict[str, type[TableStream]] = {
    job.result.name: job
    for job in (
        minutes.SessionMinuteStream,
        minutes.BasketValueStream,
        minutes.ValueBarStream,
        minutes.FeedGapStream,
        daily.SmoothedCloseStream,
        strategies.DrawdownStream,
        strategies.SwitchDecisionStream,
        strategies.PositionStream,
        training.TrainingStatusStream,
    )
}
